"""Near duplicates: an exact Jaccard join on word shingles by PartEnum signatures.

A document's set holds its distinct shingles, by default of four words. Two sets with a given
similarity differ in a bounded number k of elements. Hashing deals all shingles into
more than k / 2 blocks of three parts each, so in at least one block no more than one part differs. A
signature is the content of two parts of a block, and each block gives all three pairs: linked
sets agree in at least one. Sets only compare with others of similar
size, so sizes fall into bands, each with its own number of blocks, and a set
near the upper end of a band also signs for the next one.

Sets with a common signature are candidates, and the exact similarity of
candidates decides. Equal sets count as one throughout. In each group of a
signature all members are compared with its hub, the one that shares most
signatures. Where this leaves some apart, small groups are compared in full. In
crowded ones only those pairs are that share one of their rarest elements, as linked
sets must. No link is lost, and large groups of near copies do not turn into all
their pairs.

Defined cases: words are what white space separates, with A-Z in lower case. A
text of fewer words than a shingle has all its words as its one shingle. Null texts
and texts without words have empty sets and link with nothing. Rows repeated
under one doc_id are one document. Columns besides ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.sizing import broadcast_if_small
from ..session import materialize
from .characters import join_codes, text_groups, word_bounds

SHINGLE_WORDS = 4
# Two sets link when 100 * shared >= percent * united.
PERCENT = 85
# Linked sets are in the same size band or in neighbouring ones, so the sizes of
# linked sets must not differ by more than this factor.
BAND_WIDTH = 1.6
# Signature groups with more sets than this are crowded.
CROWD = 12
# About so many signatures are packed at once.
PACKED = 1 << 20
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def scramble(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Values spread over all 64 bits."""
    values = (values + np.uint64((int(salt) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * MIX[0]
    values ^= values >> np.uint64(31)
    values *= MIX[1]
    return values ^ values >> np.uint64(29)


def shingle_sets(texts: list[str | None], words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    codes, starts = join_codes(texts)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    begin, end = word_bounds(inside)
    if not len(begin):
        return [np.zeros(0, dtype=np.uint64) for _ in texts]
    chars = codes[inside].astype(np.uint64)
    chars[(chars >= 65) & (chars <= 90)] += np.uint64(32)
    sizes = end - begin
    first = np.cumsum(sizes) - sizes
    chars |= (np.arange(len(chars)) - np.repeat(first, sizes)).astype(np.uint64) << np.uint64(32)
    words = scramble(np.add.reduceat(scramble(chars), first))
    owner = np.searchsorted(starts, begin, side="right") - 1
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    rolled = words.copy()
    for k in range(1, words_each):
        rolled[:-k] = scramble(rolled[:-k], k) ^ words[k:]
    sets = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a >= words_each:
            sets.append(np.unique(rolled[a:b - words_each + 1]))
        else:
            whole = scramble(np.arange(b - a).astype(np.uint64) ^ words[a:b], b - a)
            sets.append(scramble(whole.sum(keepdims=True)) if b > a else words[:0])
    return sets


def most_apart(size: int, percent: int) -> int:
    """The most elements in which two linked sets of at most ``size`` elements differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lower ends of the size bands; the first band holds sets that link with equal ones only."""
    edges = [1, -(-percent // (100 - percent))]
    while edges[-1] <= largest:
        edges.append(int(edges[-1] * BAND_WIDTH) + 1)
    return np.array(edges)


def part_signatures(elements: np.ndarray, band: int, upper: int, percent: int) -> tuple[np.ndarray, int]:
    """Signatures of one set for the size band that ends before ``upper``, and
    how many of them it has in common with every set that it is linked with.

    Agreeing in empty parts says nothing. A set with so many of them that no
    other agreement is certain is dealt out again in another way, until it has
    fewer; of two linked sets the one that stops first has what it needs.
    """
    differ = most_apart(upper - 1, percent)
    blocks = differ // 2 + 1 + differ // 16
    found = []
    for deal in count():
        dealt = scramble(elements, band << 16 | deal)
        part = (dealt >> np.uint64(32)).astype(np.int64) % (3 * blocks)

        def without_each(values: np.ndarray | None) -> np.ndarray:
            """Sums over the other two parts of its block, for each part; sums of 26 bits stay exact in doubles."""
            sums = np.bincount(part, values, 3 * blocks).astype(np.uint64).reshape(blocks, 3)
            return (sums.sum(axis=1, keepdims=True) - sums).ravel()

        low = without_each(dealt & np.uint64((1 << 26) - 1))
        high = without_each(scramble(dealt) >> np.uint64(38))
        used = np.flatnonzero(without_each(None))
        content = scramble(low[used] | high[used] << np.uint64(32), band << 16 | deal)
        found.append(scramble(content + used.astype(np.uint64)))
        # The first difference in a block spoils two of its signatures and the second the last one, so linked
        # sets agree in 2 * blocks - differ of them; those empty in one are empty in the other then.
        certain = 2 * blocks - differ - (3 * blocks - len(used))
        if certain > 0:
            return np.concatenate(found), certain if deal == 0 else 1


def name_set(elements: np.ndarray) -> int:
    """A hash of a whole set; 0 for the empty one."""
    return int(scramble(scramble(elements, 1).sum(keepdims=True), len(elements))[0].view(np.int64)) if len(elements) else 0


def name_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """doc_id, n_shingles, set_id: the set of each document."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                sets = shingle_sets(texts[part], words_each)
                yield pd.DataFrame({"doc_id": batch["doc_id"].values[part], "n_shingles": [len(s) for s in sets],
                                    "set_id": [name_set(s) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(name, "doc_id long, n_shingles long, set_id long")


def sign_sets(docs: DataFrame, words_each: int, percent: int, buckets: int) -> DataFrame:
    """bucket, signatures, set_ids, least_shared: signatures of all sets that may be linked with others.

    Linked sets have at least ``least_shared`` signatures in common, which is
    counted up to 127 only. Of equal sets in a task only the first is signed.
    Signatures take more room than the texts. So they are not stored, and those of one
    bucket travel in few rows of arrays, by half their bits: the bucket stands for the rest.
    """

    def pack(held: list[tuple[int, int, np.ndarray]]) -> pd.DataFrame:
        set_ids, least, found = zip(*held, strict=True)
        sizes = [len(signatures) for signatures in found]
        signatures = np.concatenate(found)
        bucket = (signatures >> np.uint64(32)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        columns = {"signatures": signatures.astype(np.uint32).view(np.int32), "set_ids": np.repeat(np.array(set_ids), sizes),
                   "least_shared": np.repeat(np.minimum(least, 127).astype(np.int8), sizes)}
        return pd.DataFrame({"bucket": used.astype(np.int32)} | {
            name: np.split(values[order], starts[1:]) for name, values in columns.items()})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = size_bands(1 << 40, percent)
        seen: set[int] = set()
        held, n_held = [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                for elements in shingle_sets(texts[part], words_each):
                    size, set_id = len(elements), name_set(elements)
                    if size < edges[1] or set_id in seen:
                        continue
                    seen.add(set_id)
                    band = int(np.searchsorted(edges, size, side="right")) - 1
                    bands = [band] + [band + 1] * bool(100 * size >= percent * edges[band + 1])
                    found, certain = zip(*(part_signatures(elements, b, int(edges[b + 1]), percent) for b in bands), strict=True)
                    held.append((set_id, min(certain), np.concatenate(found)))
                    n_held += len(held[-1][2])
                    if n_held >= PACKED:
                        yield pack(held)
                        held, n_held = [], 0
        if held:
            yield pack(held)

    return docs.select("text").mapInPandas(
        sign, "bucket int, signatures array<int>, set_ids array<long>, least_shared array<tinyint>")


def shared_signatures(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """signature, set_id, least_shared: the sets of every signature that several sets have."""

    def keep_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted; the last one of a batch waits for its successor.
        columns = ["signature", "set_id", "least_shared"]
        last = np.zeros((0, 3), dtype=np.int64)
        held = False  # whether the waiting row shares its signature with the one before it
        for batch in batches:
            rows = np.concatenate([last, batch.to_numpy()])
            rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
            same = rows[1:, 0] == rows[:-1, 0]
            shared = np.append(held, same) if len(last) else np.append(False, same)
            shared[:-1] |= same
            last, held = rows[-1:], bool(shared[-1])
            yield pd.DataFrame(rows[:-1][shared[:-1]], columns=columns)
        if held:
            yield pd.DataFrame(last, columns=columns)

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = sign_sets(docs, words_each, percent, buckets).repartitionById(buckets, "bucket")
    rows = packed.select("bucket", F.explode(F.arrays_zip("signatures", "set_ids", "least_shared")).alias("one")).select(
        (F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("one.signatures")).alias("signature"),
        F.col("one.set_ids").alias("set_id"), F.col("one.least_shared").cast("long").alias("least_shared"))
    return (rows.sortWithinPartitions("signature", "set_id")
            .mapInPandas(keep_shared, "signature long, set_id long, least_shared long"))


def elements_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """set_id, elements of the sets (set_id, doc_id) that ``wanted`` (set_id) names."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_groups(texts):
                yield pd.DataFrame({"set_id": batch["set_id"].values[part],
                                    "elements": [s.view(np.int64) for s in shingle_sets(texts[part], words_each)]})

    named = sets.join(wanted.distinct(), "set_id", "left_semi").select("doc_id", "set_id")
    return materialize(docs.select("doc_id", "text").join(broadcast_if_small(named), "doc_id")
                       .mapInPandas(hash_texts, "set_id long, elements array<long>"), "set-elements").dropDuplicates(["set_id"])


def linked_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that are linked."""
    elements = elements_of(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), words_each)
    both = (pairs.join(elements.select(F.col("set_id").alias("a"), F.col("elements").alias("left")), "a")
            .join(elements.select(F.col("set_id").alias("b"), F.col("elements").alias("right")), "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    united = F.size("left") + F.size("right") - F.col("shared")
    return materialize(both.where(100 * F.col("shared") >= percent * united).select("a", "b"), "linked-pairs")


def similar_sizes(left: str, right: str, percent: int) -> Column:
    return 100 * F.least(left, right) >= percent * F.greatest(left, right)


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """``pairs`` without those that share fewer signatures than linked sets do."""
    left, right = (signed.select(F.col("set_id").alias(end), F.col("signatures").alias(f"signatures_{end}"),
                                 F.col("least_shared").alias(f"least_{end}")) for end in ("a", "b"))
    shared = F.size(F.array_intersect("signatures_a", "signatures_b"))
    return materialize(pairs.distinct().join(left, "a").join(right, "b")
                       .where(shared >= F.greatest("least_a", "least_b")).select("a", "b"), "likely-pairs")


def pairs_in_small_groups(groups: DataFrame, percent: int) -> DataFrame:
    """a, b: pairs from different components in groups that are not crowded."""
    small = groups.where(~F.col("crowded") & (F.col("n_members") > 2))
    other = small.select("signature", F.col("set_id").alias("other"), F.col("component").alias("its_component"),
                         F.col("n_shingles").alias("its_size"))
    return (small.where("apart").join(other, "signature")
            .where((F.col("component") != F.col("its_component")) & similar_sizes("n_shingles", "its_size", percent))
            .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")))


def pairs_in_crowds(members: DataFrame, percent: int) -> DataFrame:
    """a, b: pairs from different components that may be linked, from members (set_id, component, elements)
    of crowded groups.

    If all sets list their elements in one order, two linked ones have an element in common among the
    first of each, up to the share in which they may differ. The order is from rare to frequent, so sets that
    are no near copies of many others are listed under elements that few or none share. What stands before
    the first common element is not shared, so its places say how much can be. Elements of one
    component alone lead nowhere. Under the others each pair includes a set from outside the
    largest component, which spares a crowd the comparison with itself.
    """
    each = members.select("set_id", F.explode("elements").alias("element"))
    common = each.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = (each.join(common, "element").groupBy("set_id")
               .agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("common")))
    size = F.size("elements")
    alone = size - F.size("common")
    first = size - F.ceil(size * percent / 100).cast("int") + 1 - alone
    listed = members.join(ordered, "set_id").where(first > 0).select(
        "set_id", "component", size.alias("n_shingles"), alone.alias("alone"),
        F.posexplode(F.slice("common", F.lit(1), first)["element"]).alias("at", "element"))
    listed = materialize(listed.withColumn("most_shared", F.col("n_shingles") - F.col("alone") - F.col("at")).drop("alone", "at"),
                         "rare-elements")
    mixed = (listed.groupBy("element", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("element")
             .agg(F.count(F.lit(1)).alias("components"), F.max(F.struct("n", "component"))["component"].alias("largest"))
             .where("components > 1").select("element", "largest"))
    listed = materialize(listed.join(mixed, "element"), "mixed-elements")
    other = listed.select("element", F.col("set_id").alias("other"), F.col("component").alias("its_component"),
                          F.col("n_shingles").alias("its_size"), F.col("most_shared").alias("its_most"))
    shared, sizes = F.least("most_shared", "its_most"), F.col("n_shingles") + F.col("its_size")
    return (listed.where("component != largest").join(other, "element")
            .where((F.col("component") != F.col("its_component")) & ((100 + percent) * shared >= percent * sizes))
            .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")))


def link_sets(docs: DataFrame, sets: DataFrame, members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """a, b: links between sets that connect all that are similar; ``members`` are the shared signatures."""
    # A set that shares too few signatures with all others together is linked with none.
    signed = materialize(
        members.groupBy("set_id").agg(F.collect_list("signature").alias("signatures"), F.max("least_shared").alias("least_shared"))
        .where(F.size("signatures") >= F.col("least_shared")), "likely-sets")
    weighted = signed.select("set_id", F.size("signatures").alias("weight"), F.explode("signatures").alias("signature"))
    hubs = weighted.groupBy("signature").agg(
        F.max(F.struct("weight", "set_id")).alias("hub"), F.count(F.lit(1)).alias("n_members"))
    groups = materialize(
        weighted.join(hubs.where("n_members > 1"), "signature").where(F.col("set_id") != F.col("hub.set_id"))
        .select("signature", "n_members", (F.col("n_members") > CROWD).alias("crowded"), "set_id",
                F.col("hub.set_id").alias("hub")), "signature-groups")
    links = linked_pairs(docs, sets, likely_pairs(groups.select(F.col("hub").alias("a"), F.col("set_id").alias("b")), signed),
                         words_each, percent)

    # What is left: groups in which some members are not connected with the hub.
    parts = connected_components(links)
    placed = sets.select("set_id", "n_shingles").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "set_id")), "placed-sets")
    hub_parts = placed.select(F.col("set_id").alias("hub"), F.col("component").alias("hub_component"))
    groups = materialize(groups.join(placed, "set_id").join(hub_parts, "hub")
                         .withColumn("apart", F.col("component") != F.col("hub_component")).drop("hub_component"), "placed-groups")
    crowded = groups.where("crowded")
    split = crowded.where("apart").select("signature").distinct()
    wanted = crowded.join(split, "signature", "left_semi").select(F.explode(F.array("hub", "set_id")).alias("set_id"))
    crowd = elements_of(docs, sets, wanted, words_each).join(placed.select("set_id", "component"), "set_id")
    rest = pairs_in_small_groups(groups, percent).unionByName(pairs_in_crowds(materialize(crowd, "crowded-sets"), percent))
    return links.unionByName(linked_pairs(docs, sets, likely_pairs(rest, signed), words_each, percent))


def group_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id: one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to. Two documents
    link when they share ``percent`` of their shingles of ``words_each`` words.
    """
    if not 100 / BAND_WIDTH <= percent < 100:
        raise ValueError(f"percent must be at least {100 / BAND_WIDTH} and less than 100, not {percent}")
    every = materialize(name_sets(docs, words_each), "named-sets")
    filled = every.where("n_shingles > 0")
    sets = materialize(filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    members = materialize(shared_signatures(docs, words_each, percent), "shared-signatures")
    parts = connected_components(link_sets(docs, sets, members, words_each, percent))
    named = sets.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_id", "component_id")
    return (filled.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id")
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(every.where("n_shingles = 0")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay: of each group the document with the smallest doc_id."""
    copies = group_near_copies(docs, words_each, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
