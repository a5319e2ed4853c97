"""Watch looked-up packages: score them again once their last score has expired.

A lookup scores its package when the last scoring is more than ``ttl_days``
whole days old. Lookups may come late or twice, and a late one can move every
later scoring of its package. Each micro-batch therefore finds the packages
for which one of its lookups is due, and scores them anew from that lookup on.

Two logs hold the progress, one folder per micro-batch: the lookups seen, and
the scorings made with the time from which they replace older ones. A
micro-batch reads only folders older than its own and overwrites its own, so a
replay after a stop gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.moments import PACKAGE, History, landed_history, verdicts_at_moments
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources import snapshots as S
from ..sources.catalog import DIMENSIONS
from ..sources.tables import Inputs, table_pattern
from .jobs import _has_batches, _run, append_changes, file_stream

VERDICTS = [name for name, _, _ in DIMENSIONS]
LOOKUPS = "ecosystem string, name string, at timestamp"
SCORINGS = ("ecosystem string, name string, at timestamp, since timestamp, "
            + ", ".join(f"{name} string" for name in VERDICTS))


def read_log(spark: SparkSession, log: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those ``before`` one, with their ``batch_id``."""
    schema += ", batch_id long"
    if not _has_batches(spark, log):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", log).parquet(log)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def standing_scorings(scorings: DataFrame) -> DataFrame:
    """The scorings that no later micro-batch has replaced."""
    later = (Window.partitionBy(*PACKAGE).orderBy(-F.col("batch_id")).rangeBetween(Window.unboundedPreceding, -1))
    return (scorings.withColumn("replaced", F.min("since").over(later))
            .where("replaced IS NULL OR at < replaced").drop("replaced", "since", "batch_id"))


def expiry(ttl_days: int):
    """Whole days must exceed the lifetime, so a score expires one day after it."""
    return F.make_dt_interval(F.lit(ttl_days + 1))


def first_due(lookups: DataFrame, scorings: DataFrame, ttl_days: int) -> DataFrame:
    """ecosystem, name, at: the earliest lookup of each package that finds no fresh score.

    A package has at most one scoring per lifetime, so its scorings fit in one row.
    """
    scored = scorings.groupBy(*PACKAGE).agg(F.collect_list("at").alias("scored"))
    last = F.array_max(F.filter("scored", lambda at: at <= F.col("at")))
    return (lookups.join(scored, PACKAGE, "left").withColumn("last", last)
            .where(F.col("last").isNull() | (F.col("at") >= F.col("last") + expiry(ttl_days)))
            .groupBy(*PACKAGE).agg(F.min("at").alias("at")))


def scoring_times(first: DataFrame, lookups: DataFrame, ttl_days: int) -> DataFrame:
    """ecosystem, name, at, since: from its ``first`` scoring on, all times at which a package is scored.

    Each round finds the next scoring of all packages by one combinable minimum, so no task holds
    the lookups of a popular package. There are as many rounds as lifetimes in the time covered.
    """
    last = materialize(first.withColumn("since", F.col("at")), "first-scorings")
    waiting = materialize(lookups.join(last.select(*PACKAGE, "since"), PACKAGE)
                          .where(F.col("at") >= F.col("since") + expiry(ttl_days)).select(*PACKAGE, "at"), "later-lookups")
    found = []
    while not last.isEmpty():
        found.append(last)
        fresh_until = last.select(*PACKAGE, "since", (F.col("at") + expiry(ttl_days)).alias("expires"))
        last = materialize(waiting.join(fresh_until, PACKAGE).where("at >= expires")
                           .groupBy(*PACKAGE, "since").agg(F.min("at").alias("at")).select(*PACKAGE, "at", "since"), "next-scorings")
    return reduce(DataFrame.unionByName, found, last)


def changed_verdicts(scorings: DataFrame) -> DataFrame:
    """ecosystem, name, scored_at, the four verdicts, changed: first scorings, and those that
    differ from the one before them, with the dimensions that do."""
    before = F.lag(F.struct(*VERDICTS)).over(Window.partitionBy(*PACKAGE).orderBy("at"))
    rows = scorings.withColumn("before", before)
    changed = F.array_join(F.array(*[F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name) for name in VERDICTS]), ",")
    first = F.col("before").isNull()
    return (rows.withColumn("changed", F.when(first, "").otherwise(changed)).where(first | (F.col("changed") != ""))
            .select(*PACKAGE, F.col("at").alias("scored_at"), *VERDICTS, "changed"))


def run_verdict_watch_stream(spark: SparkSession, folder: str, history: History, work: str, ttl_days: int = 1,
                             policy: Policy = DEFAULT_POLICY, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available lookup file under ``folder`` and return the changed verdicts so far.

    Packages are judged by what ``history`` held at the time of each scoring.
    Lookups of packages that had no usable registry fetch by then are left out.
    """
    known = materialize(history.packages.groupBy(*PACKAGE).agg(F.min("fetched_at").alias("known")), "known-packages")
    seen, scores = f"{work}/lookups", f"{work}/scorings"

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lookups = batch.select("ecosystem", F.col("package_name").alias("name"), F.col("ts").alias("at")).distinct()
        append_changes(lookups.join(known, PACKAGE).where("at >= known").drop("known"), seen, batch_id)
        new = session.read.schema(LOOKUPS).parquet(f"{seen}/batch_id={batch_id}")
        first = first_due(new, standing_scorings(read_log(session, scores, SCORINGS, batch_id)), ttl_days)
        times = materialize(scoring_times(first, read_log(session, seen, LOOKUPS, batch_id + 1), ttl_days), "scoring-times")
        if not times.isEmpty():
            judged = verdicts_at_moments(history, times, policy).join(times, [*PACKAGE, "at"])
            append_changes(judged.select(*PACKAGE, "at", "since", *VERDICTS), scores, batch_id)

    _run(file_stream(spark, folder, "lookups", file_glob, max_files_per_trigger)
         .writeStream.foreachBatch(watch), f"{work}/checkpoint")
    return changed_verdicts(standing_scorings(read_log(spark, scores, SCORINGS)))


def verdict_watch_stream(spark: SparkSession, root: str, ttl_days: int = 1,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdicts that changed between scorings of looked-up packages, from the landed lookup log."""
    return run_verdict_watch_stream(spark, table_pattern(root, "lookups"), landed_history(Inputs(spark, root), policy),
                                    S.scratch_folder(spark, "verdict-watch"), ttl_days, policy, "*.parquet")
