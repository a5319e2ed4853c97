"""Removal of passages that occur more than once, by distributed prefix doubling.

A byte goes when it lies in a string of 200 bytes that also starts somewhere
else in the corpus, in the same document or another. Strings are named as in
a suffix array built by prefix doubling: the name of 2n bytes comes from the
names of its halves, and the names of two overlapping stretches identify every
length between. Spark sorts the names and names again, with longer strings,
what is neither unique nor settled, until 200 bytes are reached.

Not every position is sorted. Of the 32-byte strings within 200 bytes the one
with the least name is their anchor, and equal strings have equal anchors. All
strings with one anchor form a block; it is settled as a whole when nothing
else has its anchor, or when everything around the anchor that its strings
cover occurs again. Other blocks, at the edges of repeated passages, are split
into smaller ones and finally into single strings.

Defined cases: texts are UTF-8 bytes and a null text is empty. Rows repeated
under one doc_id are copies of each other. Columns besides ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize
from .characters import text_groups

LENGTH = 200
ANCHOR = 32
# Strings of an anchor start up to this many bytes before it, and as many form a block.
REACH = LENGTH - ANCHOR + 1
BLOCK_SIZES = (REACH, 13, 1)
BLOCK = "core long, around long, doc_id long, anchor long, first long, last long"
LOW_BITS = np.uint64(24)


def pair_names(left: np.ndarray, right: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ right >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed += np.asarray(salt).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(29)


class Names:
    """Names of all strings up to 511 bytes of some texts that follow each other."""

    def __init__(self, data: np.ndarray):
        self.by_power = [pair_names(data.astype(np.uint64), data.astype(np.uint64), 0)]
        for power in range(8):
            known, step = self.by_power[-1], 1 << power
            longer = known.copy()
            longer[:-step] = pair_names(known[:-step], known[step:], power + 1)
            self.by_power.append(longer)

    def of(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Names of the strings with these starts and lengths."""
        found = np.zeros(len(start), dtype=np.uint64)
        powers = np.frexp(length)[1] - 1
        for power in np.unique(powers):
            at = powers == power
            names = self.by_power[power]
            found[at] = pair_names(names[start[at]], names[start[at] + length[at] - (1 << power)], length[at])
        return found


def anchor_blocks(names: Names, bounds: np.ndarray) -> pd.DataFrame:
    """text, anchor, first, last: all string starts of the texts, by the anchor of their strings.

    Text i takes the bytes from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    grams = names.by_power[ANCHOR.bit_length() - 1]
    low = np.uint64((1 << int(LOW_BITS)) - 1)
    places = np.arange(len(grams), dtype=np.uint64)
    # The place in the lower bits breaks ties; it is relative, so texts of any length fit.
    found = []
    for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for start in range(begin, end - LENGTH + 1, 1 << 23):
            stop = min(start + (1 << 23), end - LENGTH + 1)
            least = grams[start:stop + REACH - 1] & ~low | places[:stop - start + REACH - 1]
            width = 1
            while width < REACH:
                step = min(width, REACH - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            anchors = (least & low).astype(np.int64) + start
            cuts = np.flatnonzero(np.diff(anchors, prepend=-1))
            found.append(np.stack([np.full(len(cuts), i), anchors[cuts], cuts + start,
                                   np.append(cuts[1:], len(anchors)) - 1 + start]))
    rows = np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype=np.int64)
    return pd.DataFrame(rows.T, columns=["text", "anchor", "first", "last"])


def name_blocks(names: Names, blocks: pd.DataFrame, size: int) -> pd.DataFrame:
    """``blocks`` split so that each spans ``size`` distances from its anchor, with names.

    ``core`` names what all strings of a full block share, ``around`` all bytes
    that the strings of this block cover.
    """
    near, far = (blocks["anchor"] - blocks["last"]) // size, (blocks["anchor"] - blocks["first"]) // size
    times = (far - near + 1).to_numpy()
    rows = blocks.loc[blocks.index.repeat(times)].reset_index(drop=True)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(near.to_numpy(), times)
    anchor = rows["anchor"].to_numpy()
    rows["first"] = np.maximum(rows["first"], anchor - number * size - size + 1)
    rows["last"] = np.minimum(rows["last"], anchor - number * size)
    core = names.of(anchor - number * size, np.full(len(rows), LENGTH - size + 1))
    rows["core"] = pair_names(core, core, number).view(np.int64)
    first = rows["first"].to_numpy()
    around = names.of(first, rows["last"].to_numpy() - first + LENGTH)
    rows["around"] = pair_names(around, around, anchor - first).view(np.int64)
    return rows


def block_names(docs: DataFrame, size: int) -> DataFrame:
    """Named blocks of all texts, or of the ``blocks`` that ``docs`` lists for each text."""
    listed = "blocks" in docs.columns

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                data = [(text or "").encode("utf-8", "surrogatepass") for text in texts[part]]
                bounds = np.cumsum([0] + [len(text) for text in data])
                if not bounds[-1]:
                    continue
                names = Names(np.frombuffer(b"".join(data), dtype=np.uint8))
                if listed:
                    lists = [np.array([tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows])
                             for rows in batch["blocks"].iloc[part]]
                    owner = np.repeat(np.arange(len(lists)), [len(rows) for rows in lists])
                    blocks = pd.DataFrame(np.concatenate(lists) + bounds[owner][:, None],
                                          columns=["anchor", "first", "last"])
                    blocks.insert(0, "text", owner)
                else:
                    blocks = anchor_blocks(names, bounds)
                rows = name_blocks(names, blocks, size)
                begin = bounds[rows["text"]]
                yield pd.DataFrame({
                    "core": rows["core"], "around": rows["around"],
                    "doc_id": batch["doc_id"].values[part][rows["text"]], "anchor": rows["anchor"] - begin,
                    "first": rows["first"] - begin, "last": rows["last"] - begin})

    return docs.mapInPandas(name, BLOCK)


def settle_blocks(blocks: DataFrame) -> DataFrame:
    """doc_id, anchor, first, last, repeated, open: blocks that have their core in common with others.

    A block is ``repeated`` when all around it occurs again, and ``open`` when
    its core also has other surroundings; of equal blocks only the outermost
    ones in sorting order stay open.
    """

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last row of a batch waits for its successor.
        last, before = np.zeros((0, 6), dtype=np.int64), np.zeros((1, 2), dtype=bool)

        def judge(rows: np.ndarray, core: np.ndarray, whole: np.ndarray) -> pd.DataFrame:
            repeated = whole[:-1] | whole[1:]
            still_open = core[:-1] & ~whole[:-1] | core[1:] & ~whole[1:]
            found = pd.DataFrame(rows[:, 2:], columns=["doc_id", "anchor", "first", "last"])
            return found.assign(repeated=repeated, open=still_open)[repeated | still_open]

        for batch in batches:
            rows = np.concatenate([last, batch.to_numpy()])
            core = rows[1:, 0] == rows[:-1, 0]
            links = np.concatenate([before, np.stack([core, core & (rows[1:, 1] == rows[:-1, 1])], axis=1)])
            yield judge(rows[:-1], links[:, 0], links[:, 1])
            last, before = rows[-1:], links[-1:]
        if len(last):
            links = np.concatenate([before, np.zeros((1, 2), dtype=bool)])
            yield judge(last, links[:, 0], links[:, 1])

    return (blocks.repartition("core").sortWithinPartitions("core", "around")
            .mapInPandas(settle, "doc_id long, anchor long, first long, last long, repeated boolean, open boolean"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, first, last: string starts, in ranges, whose 200 bytes also start elsewhere."""
    texts = docs.select("doc_id", "text")
    found = []
    waiting = texts
    for size in BLOCK_SIZES:
        settled = materialize(settle_blocks(block_names(waiting, size)), "repeated-blocks")
        found.append(settled.where("repeated").select("doc_id", "first", "last"))
        if size > 1:
            lists = settled.where("open").groupBy("doc_id").agg(
                F.collect_list(F.struct("anchor", "first", "last")).alias("blocks"))
            ids = settled.where("open").select("doc_id").distinct()
            waiting = texts.join(broadcast_if_small(ids), "doc_id", "left_semi").join(lists, "doc_id")
    return found[0].unionByName(found[1]).unionByName(found[2])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept: one row per row of ``docs``.

    ``kept`` holds the remaining bytes, ``n_spans`` counts the removed runs.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, firsts, lasts in zip(*(batch[c] for c in ("doc_id", "text", "firsts", "lasts")), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, n_spans = data, 0
                if firsts is not None:
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, firsts, 1)
                    np.add.at(change, lasts + LENGTH, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    n_spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), len(data) - len(kept), n_spans, sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    ranges = repeated_ranges(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    lists = ranges.select("doc_id", F.col("ranges.first").alias("firsts"), F.col("ranges.last").alias("lasts"))
    return (docs.select("doc_id", "text").join(lists, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
