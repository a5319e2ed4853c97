"""Toxicity of documents by FTRL-proximal logistic regression.

Features are hashed words, word pairs and skip-grams (pairs with one word
between them), each counted once per document. Training takes one labelled
document after the other with a learning rate per coordinate, and the L1
penalty leaves few weights that are not zero; these are what executors
receive.

Defined cases: a null or empty text has no features and gets the score of the
intercept. Labels that are null or belong to no document are left out. A
training set without rows gives score 0.5 throughout. Repeated rows get equal
results. Columns besides the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .characters import join_codes, lower_letters, text_groups, word_bounds

FEATURE_BITS = 20
# Training is one pass after another in a single task, so it takes at most about this many rows.
TRAINING_ROWS = 20_000
PASSES = 5


@dataclass(frozen=True)
class Rates:
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    toxic: float = 3.0  # how much more a toxic document counts, as they are few


def hashed_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, pair and skip-gram of ``texts``."""
    codes, starts = join_codes(texts)
    letters = lower_letters()[codes]
    begin, end = word_bounds(letters > 0)
    if not len(begin):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = np.flatnonzero(letters)
    sizes = end - begin
    place = (np.arange(len(inside)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
    mixed = (letters[inside] + (place << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    words = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), np.cumsum(sizes) - sizes)
    text_of = np.searchsorted(starts, begin, side="right") - 1
    found, owners = [words], [text_of]
    for gap, factor in ((1, 0x94D049BB133111EB), (2, 0xD6E8FEB86659FD93)):
        same = text_of[gap:] == text_of[:-gap]
        found.append((words[:-gap] * np.uint64(factor) + words[gap:])[same])
        owners.append(text_of[gap:][same])
    features = np.concatenate(found) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate(owners), features.astype(np.int64)


def train(rows: list[tuple[int, np.ndarray]], rates: Rates, passes: int) -> tuple[np.ndarray, float]:
    """Weights and intercept after ``passes`` over (label, distinct features)."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        pull = np.maximum(np.abs(z[at]) - np.where(at == size, 0, rates.l1), 0) * -np.sign(z[at])
        return pull / ((rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2)

    for _ in range(passes):
        for label, features in rows:
            at = np.append(features, size)
            w = weights(at)
            error = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * (rates.toxic if label else 1)
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rates.alpha
            z[at] += error - step * w
            n[at] += error * error
    fitted = weights(np.arange(size + 1))
    return fitted[:-1], float(fitted[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rates: Rates = Rates(), passes: int = PASSES,
                 most_rows: int = TRAINING_ROWS) -> DataFrame:
    """feature, weight: the weights that are not zero, the intercept as feature -1.

    ``labels`` has doc_id and toxic (0 or 1). Of more than ``most_rows``
    labelled documents a sample by hash is taken.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    n_labels = labels.count()
    if n_labels > most_rows:
        share = int(most_rows / n_labels * 1_000_000)
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                owners, features = hashed_features(texts[part])
                pairs = np.unique(owners << FEATURE_BITS | features)
                cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, len(texts[part])))
                sets = np.split((pairs & (1 << FEATURE_BITS) - 1).astype(np.int32), cuts)
                yield pd.DataFrame({"doc_id": batch["doc_id"].values[part], "toxic": batch["toxic"].values[part],
                                    "features": sets})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["doc_id"], batch["toxic"], batch["features"], strict=True)]
        rows.sort(key=lambda row: (row[0] * 0x9E3779B97F4A7C15 & (1 << 64) - 1, row[1], len(row[2])))
        fitted, intercept = train([(toxic, features) for _, toxic, features in rows], rates, passes)
        used = np.flatnonzero(fitted)
        yield pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(fitted[used], intercept)})

    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    # Written first, so that only training runs in a single task, not the search for labelled texts.
    features = materialize(labelled.mapInPandas(extract, "doc_id long, toxic int, features array<int>"), "labelled-features")
    return features.coalesce(1).mapInPandas(fit, "feature int, weight double")


def score_toxicity(docs: DataFrame, weights: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, score, predicted: one row per row of ``docs``; ``predicted`` is 1 from ``threshold`` on."""
    # At most one weight per hashed feature, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(weights.toPandas())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dense = np.zeros(1 << FEATURE_BITS)
        listed = shared.value[shared.value["feature"] >= 0]
        dense[listed["feature"]] = listed["weight"]
        intercept = shared.value.loc[shared.value["feature"] < 0, "weight"].sum()
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                owners, features = hashed_features(texts[part])
                weighty = dense[features] != 0
                pairs = np.unique(owners[weighty] << FEATURE_BITS | features[weighty])
                sums = np.bincount(pairs >> FEATURE_BITS, dense[pairs & (1 << FEATURE_BITS) - 1], len(texts[part]))
                yield pd.DataFrame({"doc_id": batch["doc_id"].values[part],
                                    "score": 1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30)))})

    return (docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
