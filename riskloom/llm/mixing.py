"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a target size. Documents carry a hash of their id, and a
source takes those under its threshold. The threshold is found without
sorting: sizes are summed by source and hash range, the range in which the
running sum crosses the target is found, and only that range is divided
further.

Defined cases: a null text has size 0; documents of a null source form a
source of their own, which comes last. Rows repeated under one doc_id are
taken together. Columns besides ``doc_id``, ``text`` and ``source`` are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
HASH_BITS, STEP_BITS = 60, 10
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """source, source_no, source_size, target: ``share`` of all sizes dealt out by weight.

    Sources in code point order, null last, weigh ``weights`` in turn. No
    target exceeds ``most`` times its source's size; what is over goes to the
    other sources by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(
        lambda pair: (pair[0][0], pair[1], pair[0][1], weights[pair[1] % len(weights)]))
    sources = materialize(spark.createDataFrame(
        ordered, "source string, source_no long, source_size long, weight double"), "mix-sources")
    limit = (F.col("source_size") * most).cast("double")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # All sources below their limit get the same amount per unit of weight.
    per_weight, last = 0.0, -1.0
    while per_weight != last:
        last = per_weight
        full = limit <= F.col("weight") * last
        capped, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if free:
            per_weight = max(last, (budget - (capped or 0.0)) / free)
    return sources.select("source", "source_no", "source_size",
                          F.least(limit, F.col("weight") * per_weight).alias("target"))


def hash_thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """source_no, threshold: documents whose hash is below it add up to ``wanted``.

    ``wanted`` has source_no and missing, a size between 0 and the source's
    own. The document at the threshold is taken when that comes nearer.
    """
    open_ranges = wanted.select("source_no", "missing", F.lit(0).cast("long").alias("range"))
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = sized.join(
            broadcast_if_small(open_ranges),
            (sized.source_no == open_ranges.source_no)
            & (F.shiftright("hash", bits + STEP_BITS) == open_ranges.range)).drop(open_ranges.source_no)
        histogram = (inside.groupBy("source_no", "missing", F.shiftright("hash", bits).alias("range"))
                     .agg(F.sum("size").alias("sum"), F.countDistinct("hash").alias("n_hashes")))
        so_far = Window.partitionBy("source_no").orderBy("range")
        crossing = (histogram.withColumn("up_to", F.sum("sum").over(so_far))
                    .where(F.col("up_to") >= F.col("missing"))
                    .groupBy("source_no").agg(F.min(F.struct("range", "missing", "sum", "up_to", "n_hashes")).alias("at")))
        found = materialize(crossing.select(
            "source_no", (F.col("at.missing") - F.col("at.up_to") + F.col("at.sum")).alias("missing"),
            "at.range", "at.sum", "at.n_hashes"), "mix-thresholds")
        open_ranges = found.select("source_no", "missing", "range")
        if not found.agg(F.max("n_hashes") > 1).first()[0]:
            break
    nearer = (F.col("missing") * 2 > F.col("sum")).cast("long")
    return found.select("source_no", F.shiftleft(F.col("range") + nearer, bits).alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                most: int = MOST_REPEATS) -> DataFrame:
    """doc_id, size, source_size, target, taken, copies: one row per row of ``docs``.

    ``copies`` is how often the mix holds the document and ``taken`` the words
    this adds. Where a target exceeds the source's size, every document is
    taken once and the threshold chooses those taken again.
    """
    sizes = materialize(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.shiftright(F.xxhash64("doc_id"), 64 - HASH_BITS).bitwiseAND((1 << HASH_BITS) - 1).alias("hash")),
        "mix-sizes")
    targets = source_targets(sizes, weights, share, most)
    sized = sizes.join(broadcast_if_small(targets.withColumnRenamed("source", "s")),
                       F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("rounds", rounds).select(
        "source_no", "rounds", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("missing"))
    thresholds = hash_thresholds(sized, wanted.where("missing > 0").select("source_no", "missing"))
    plan = wanted.select("source_no", "rounds").join(thresholds, "source_no", "left")
    copies = F.col("rounds") + F.coalesce((F.col("hash") < F.col("threshold")).cast("long"), F.lit(0))
    return (sized.join(broadcast_if_small(plan), "source_no").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def add_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with all their columns and how many ``copies`` it holds."""
    others = [c for c in docs.columns if c != "copies"]
    taken = materialize(mix_sources(docs).where("copies > 0").select("doc_id", "copies").distinct(), "mix-copies")
    return docs.select(*others).join(broadcast_if_small(taken), "doc_id").select(*others, "copies")
