"""Language of documents and of spans within them.

Words are runs of letters. Their script narrows the languages that come into
question, their letter trigrams score each of these, and a Viterbi path over
the words, on which every change of language costs a penalty, labels spans of
mixed-language text. A document's language is the one that labels most of its
letters.

Defined cases: a null text and a text without letters are ``und`` with score
0. A script not met in training leaves all languages possible. Repeated rows
get equal results. Columns besides the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize
from .characters import join_codes, lower_letters, text_groups, word_bounds

BUCKETS = 1 << 16
# First code point of each script range, in order; a range ends where the next starts.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Southeast Asian"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"),
    (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFE00, "Other"), (0x20000, "Han"),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
# A language is possible in a script that holds at least this share of its letters.
LEAST_SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 12.0
IMPOSSIBLE = -100.0
BLOCK = 256
# A document has a main language when that labels at least this share of its
# letters; texts in two languages still have one.
MAIN_SHARE = 0.34
# A text is in none of the languages if its letters score this much less than
# those of training texts, each on average and all together: a few odd words
# say little.
FAR_BELOW = 5.5
FAR_BELOW_IN_ALL = 30.0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of letters by language
    scores: np.ndarray  # log probability by trigram bucket and language
    possible: np.ndarray  # by script and language
    learned: np.ndarray  # scripts that a language is written in
    usual: np.ndarray  # mean score of a letter in training texts by language


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Of the joined texts: lower-case letters, trigram bucket around each letter, text starts."""
    codes, starts = join_codes(texts)
    letters = lower_letters()[codes]
    mixed = letters * np.uint32(0x9E3779B1)
    mixed[1:] ^= letters[:-1] * np.uint32(0x85EBCA6B)
    mixed[:-1] ^= letters[1:] * np.uint32(0xC2B2AE35)
    mixed *= np.uint32(0x27D4EB2F)
    return letters, mixed >> np.uint32(16), starts


def script_of(letters: np.ndarray) -> np.ndarray:
    return SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, letters, side="right") - 1]


def count_trigrams(docs: DataFrame) -> DataFrame:
    """lang, feature, n: trigram buckets, then scripts, counted over all rows with a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), dtype=np.int64))
                texts = rows["text"].tolist()
                for part in text_groups(texts):
                    letters, buckets, _ = letter_trigrams(texts[part])
                    inside = letters > 0
                    total[:BUCKETS] += np.bincount(buckets[inside], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script_of(letters[inside]), minlength=len(SCRIPT_NAMES))
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": total[used]})

    return (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
            .mapInPandas(count, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model of every ``lang`` in ``docs``, from the letters of all their texts.

    At most one row per language and feature reaches the driver.
    """
    counts = count_trigrams(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    trigrams, scripts = table[:BUCKETS], table[BUCKETS:]
    letters = np.maximum(scripts.sum(axis=0), 1)
    scores = np.log((trigrams + 0.1) / (letters + 0.1 * BUCKETS))
    possible = scripts / letters >= LEAST_SCRIPT_SHARE
    learned = possible.any(axis=1)
    possible |= ~learned[:, None]
    return LanguageModel(languages, np.log(letters / letters.sum()), scores.astype(np.float32), possible, learned,
                         (trigrams * scores).sum(axis=0) / letters)


def cheapest_path(scores: np.ndarray, first: np.ndarray, prior: np.ndarray, penalty: float) -> np.ndarray:
    """State of every word: the best sum of scores less ``penalty`` for every change.

    ``scores`` has a row for each word of all texts in turn and ``first`` is
    where the texts start, each with a word at least. Words are handled in
    blocks, all blocks at once: first the best way through each block from
    every state to every state, then the ways through the blocks of each
    text, then the words.
    """
    n_words, n_states = scores.shape
    lengths = np.diff(np.append(first, n_words))
    n_blocks = -(-lengths // BLOCK)
    block_start = np.cumsum(n_blocks) - n_blocks
    text_of = np.repeat(np.arange(len(first)), lengths)
    place = np.arange(n_words) - first[text_of]
    row, column = block_start[text_of] + place // BLOCK, place % BLOCK
    # Words past the end of a text score 0 in every state and change nothing.
    cells = np.zeros((BLOCK, n_blocks.sum(), n_states), dtype=np.float32)
    cells[column, row] = scores

    through = np.where(np.eye(n_states, dtype=bool), 0, -penalty).astype(np.float32) + cells[0][:, None, :]
    for cell in cells[1:]:
        through = np.maximum(through, through.max(axis=2, keepdims=True) - penalty) + cell[:, None, :]

    entered = np.zeros((len(through), n_states), dtype=np.int64)
    best = np.tile(prior.astype(np.float64), (len(first), 1))
    for k in range(n_blocks.max()):
        texts = np.flatnonzero(n_blocks > k)
        ways = best[texts][:, :, None] + through[block_start[texts] + k]
        entered[block_start[texts] + k] = ways.argmax(axis=1)
        best[texts] = ways.max(axis=1)
    entry, leave = np.zeros(len(through), dtype=np.int64), np.zeros(len(through), dtype=np.int64)
    state = best.argmax(axis=1)
    for k in range(n_blocks.max() - 1, -1, -1):
        texts = np.flatnonzero(n_blocks > k)
        blocks = block_start[texts] + k
        leave[blocks] = state[texts]
        entry[blocks] = state[texts] = entered[blocks, state[texts]]

    blocks = np.arange(len(through))
    so_far = np.full((len(through), n_states), -penalty, dtype=np.float32)
    so_far[blocks, entry] = 0
    so_far += cells[0]
    changed, source = np.zeros(cells.shape, dtype=bool), np.zeros(cells.shape[:2], dtype=np.int64)
    for t in range(1, BLOCK):
        source[t] = so_far.argmax(axis=1)
        switch = so_far[blocks, source[t]][:, None] - penalty
        changed[t] = switch > so_far
        so_far = np.maximum(so_far, switch) + cells[t]
    states = np.zeros(cells.shape[:2], dtype=np.int64)
    state = leave
    for t in range(BLOCK - 1, -1, -1):
        states[t] = state
        state = np.where(changed[t, blocks, state], source[t], state)
    return states[column, row]


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> pd.DataFrame:
    """lang_pred, score and spans of each text, and whether the languages fit it."""
    letters, buckets, starts = letter_trigrams(texts)
    begin, end = word_bounds(letters > 0)
    languages, scores, spans = ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
    fits = np.zeros(len(texts), dtype=bool)
    if len(begin):
        # The sum over the buckets between words, which are not letters, is left out.
        inside = np.flatnonzero(letters)
        sizes = end - begin
        raw_scores = np.add.reduceat(model.scores[buckets[inside]], np.cumsum(sizes) - sizes)
        scripts = script_of(letters[begin])
        word_scores = np.where(model.possible[scripts], raw_scores, IMPOSSIBLE * sizes[:, None])
        text_of = np.searchsorted(starts, begin, side="right") - 1
        first = np.flatnonzero(np.diff(text_of, prepend=-1))
        states = cheapest_path(word_scores, first, model.prior, penalty)
        weights = np.zeros((len(texts), len(model.languages)))
        np.add.at(weights, (text_of, states), sizes)
        n_letters = weights.sum(axis=1)
        below = np.bincount(text_of, model.usual[states] * sizes - raw_scores[np.arange(len(states)), states], len(texts))
        readable = np.bincount(text_of, model.learned[scripts] * sizes, len(texts))
        fits = (n_letters > 0) & (2 * readable >= n_letters) & (below <= FAR_BELOW * n_letters + FAR_BELOW_IN_ALL)
        for i in text_of[first]:
            best = weights[i].argmax()
            languages[i], scores[i] = model.languages[best], weights[i, best] / weights[i].sum()
        new = np.flatnonzero((np.diff(text_of, prepend=-1) != 0) | (np.diff(states, prepend=-1) != 0))
        last = np.append(new[1:], len(begin)) - 1
        for i, a, b, state in zip(text_of[new], begin[new], end[last], states[new], strict=True):
            spans[i].append({"start": int(a - starts[i]), "end": int(b - starts[i]), "lang": model.languages[state]})
    return pd.DataFrame({"lang_pred": languages, "score": scores, "spans": spans, "fits": fits})


def judge_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The columns of ``label_languages`` and ``fits``, whether the text is in languages of the model at all."""
    # Its size is bounded by the number of languages times the buckets.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                found = label_texts(texts[part], shared.value, penalty)
                found.insert(0, "doc_id", batch["doc_id"].values[part])
                yield found

    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.expr("cast(array() as array<struct<start: int, end: int, lang: string>>)").alias("spans"),
                           F.lit(False).alias("fits"))
    return docs.select("doc_id", "text").mapInPandas(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>, fits boolean")


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score, spans: one row per row of ``docs``.

    ``score`` is the share of letters that ``lang_pred`` labels; ``spans``
    give the character ranges of the text and their languages.
    """
    return judge_languages(docs, model, penalty).drop("fits")


def drop_unreadable(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a main language, with all their columns; ``lang`` holds known languages."""
    labelled = judge_languages(docs, fit_languages(docs))
    rejected = labelled.where(~F.col("fits") | (F.col("score") < MAIN_SHARE)).select("doc_id").distinct()
    rejected = materialize(rejected, "without-language")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(*docs.columns)
