"""Benchmark items that occur in training documents.

Documents are compared with every benchmark item through windows of the
item's size in five-word shingles. Windows can only resemble an item where the
two share shingles, so shared shingles place the windows. Each window and each
item gets a SimHash fingerprint; an index over blocks of the fingerprints
finds every item within the given number of differing bits, and the exact
similarity of the two shingle multisets decides.

The best window starts at a shared shingle or ends with the document: from any
other window one can move on by a word without losing similarity.

Defined cases: words are runs of letters and digits in lower case. Null and
empty texts match nothing. Items of fewer than five words match where a document holds
them word for word; as such runs occur by chance, they are reported, but no
document is dropped for them. A document shorter than an item is compared as a whole. Repeated
rows of either table count once. Columns besides the named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints of texts at the least similarity differ in 10 of 64 bits on
# average; more than 19 is a case in some thousand.
RADIUS = 19
# Two fingerprints within the radius have a block with one differing bit at most.
BLOCKS = (RADIUS + 1) // 2
BLOCK_EDGES = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
# Two counters to a number, so 32 sums count all 64 bits.
LANES = (1 << 32) + 1


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def with_shingles(rows: DataFrame, key: str) -> DataFrame:
    """key, shingles: the hashes of every five words in a row; rows with fewer words are left out."""
    def hashes(words: Column) -> Column:
        return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))

    # As the element of an array, the list of words is made once for all its shingles.
    words = F.array(words_of("text"))
    return rows.select(key, F.explode(F.transform(words, hashes)).alias("shingles")).where("shingles is not null")


def fingerprint(shingles: Column) -> Column:
    """SimHash of 64 bits: each is set where more than half of the hashes have it set."""
    def count_two(k: int) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"),
                           lambda total, h: total + F.shiftright(h, k).bitwiseAND(F.lit(LANES)))

    bits = F.lit(0).cast("long")
    for k in range(32):
        both = count_two(k)
        for place, count in ((k, both.bitwiseAND((1 << 32) - 1)), (k + 32, F.shiftrightunsigned(both, 32))):
            bits = bits.bitwiseOR(F.shiftleft((count * 2 > F.size(shingles)).cast("long"), place))
    return bits


def blocks_of(bits: Column, near: bool) -> Column:
    """Block number and value of every block; with ``near`` also all values one bit away."""
    found = []
    for number, (low, high) in enumerate(zip(BLOCK_EDGES, BLOCK_EDGES[1:], strict=False)):
        value = F.shiftrightunsigned(bits, low).bitwiseAND((1 << high - low) - 1)
        flips = [0] + [1 << bit for bit in range(high - low)] * near
        found += [F.struct(F.lit(number).alias("block"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    return F.array(*found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity, first_word: every item found in a document, at its best window.

    ``benchmark`` has item_id and text. ``first_word`` counts from 0.
    """
    found = similar_items(docs, benchmark, similarity)
    short = (benchmark.select("item_id", words_of("text").alias("words")).distinct()
             .where(F.size("words").between(1, SHINGLE_WORDS - 1)))
    return found if short.isEmpty() else found.union(short_items(docs, short))


def short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_leaks`` for items of fewer than five words: their first place in each document that holds them.

    ``items`` has item_id and words.
    """
    def run(words: Column, start: Column | int, length: int) -> Column:
        return F.xxhash64(*(F.get(words, start + k) for k in range(length)))

    # Hashes leave out nulls, so the hash of four places is that of all words of a shorter item.
    index = items.select("item_id", run(F.col("words"), F.lit(0), SHINGLE_WORDS - 1).alias("run"))
    # As the element of an array, the list of words is made once for all its places.
    places = F.flatten(F.transform(F.array(words_of("text")), lambda words: F.transform(
        words, lambda _, at: F.array(*(run(words, at, length) for length in range(1, SHINGLE_WORDS))))))
    runs = (docs.select("doc_id", F.posexplode(places).alias("at", "runs"))
            .select("doc_id", "at", F.explode("runs").alias("run")))
    return (runs.join(broadcast_if_small(index), "run").groupBy("doc_id", "item_id")
            .agg(F.lit(1.0).alias("similarity"), F.min("at").alias("first_word")))


def similar_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``find_leaks`` for items of five words and more."""
    items = materialize(with_shingles(benchmark.select("item_id", "text").distinct(), "item_id")
                        .withColumn("item_size", F.size("shingles")), "benchmark-items")
    # Two multisets of a window's and an item's size need this much in common.
    least_shared = F.ceil(F.col("item_size") * (2 * similarity / (1 + similarity)) - 1e-9).cast("int")

    index = items.select("item_id", "item_size", F.explode(F.array_distinct("shingles")).alias("shingle"))
    texts = docs.select("doc_id", "text")
    shared = (with_shingles(texts, "doc_id")
              .select("doc_id", F.size("shingles").alias("doc_size"), F.posexplode("shingles").alias("at", "shingle"))
              .join(broadcast_if_small(index), "shingle"))
    # Every hit counts once at most, so windows with too few of them can't reach the similarity.
    hits = (shared.groupBy("doc_id", "doc_size", "item_id", "item_size")
            .agg(F.sort_array(F.collect_set("at")).alias("hits")))
    short = F.col("doc_size") < F.col("item_size")
    needed = F.when(short, F.ceil(similarity * F.col("item_size") - 1e-9).cast("int")).otherwise(least_shared)
    dense = F.filter(F.col("hits"), lambda at, i: F.coalesce(
        F.get("hits", i + F.col("needed") - 1) < at + F.col("item_size"), F.lit(False)))
    last = F.greatest(F.col("doc_size") - F.col("item_size"), F.lit(0))
    places = (hits.withColumn("needed", needed).where(F.size("hits") >= F.col("needed"))
              .select("doc_id", "item_size", F.explode(F.array_distinct(F.concat(
                  F.filter(dense, lambda at: at <= last), F.array(last)))).alias("start")).distinct())
    places = materialize(places, "window-places")

    found_docs = texts.join(broadcast_if_small(places.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    windows = (with_shingles(found_docs, "doc_id").join(broadcast_if_small(places), "doc_id")
               .select("doc_id", "item_size", "start",
                       F.slice("shingles", F.col("start") + 1, F.col("item_size")).alias("window")))
    windows = materialize(windows.withColumn("bits", fingerprint(F.col("window"))), "window-fingerprints")

    marked = items.withColumn("item_bits", fingerprint(F.col("shingles")))
    entries = marked.select("item_id", "item_size", "item_bits",
                            F.explode(blocks_of(F.col("item_bits"), near=True)).alias("entry"))
    near = (windows.select("*", F.explode(blocks_of(F.col("bits"), near=False)).alias("entry"))
            .join(broadcast_if_small(entries), ["item_size", "entry"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .dropDuplicates(["doc_id", "start", "item_id"])
            .join(items.select("item_id", "shingles"), "item_id"))
    count = lambda values, value: F.size(F.filter(values, lambda other: other == value))
    common = F.aggregate(F.array_intersect("window", "shingles"), F.lit(0), lambda total, shingle: total + F.least(
        count(F.col("window"), shingle), count(F.col("shingles"), shingle)))
    scored = near.withColumn("common", common).withColumn(
        "similarity", F.col("common") / (F.size("window") + F.size("shingles") - F.col("common")))
    return (scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of five words or more, with all their columns.

    Rows without a doc_id stay.
    """
    leaks = similar_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)
