"""Advisory jobs: de-duplication, CVSS rating, fix times and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cvss import severity_band, with_base_score
from ..functions.times import floor_days_between, as_of_literal, parse_iso_datetime, whole_days_between
from ..policy import DEFAULT_POLICY, Policy
from .sizing import broadcast_if_small

KEY = ["ecosystem", "package", "position"]

# Vector types in order of preference: the newest specification first.
VECTOR_PREFERENCE = ["CVSS_V4", "CVSS_V3", "CVSS_V2"]


def dedupe_advisories(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ids no earlier advisory of the package holds.

    A row survives exactly when it is the first holder of every one of its
    ids (advisory id and aliases), whether or not the earlier holder
    survived. The first position of each id is a combinable aggregate, so a
    hot id costs one partial row per map task.
    """
    v = F.col("v")
    ids = entries.select(*KEY, F.explode(F.array_distinct(F.concat(
        F.array(v["id"]), F.coalesce(v["aliases"], F.array().cast("array<string>"))))).alias("id"))
    ids = ids.where(F.col("id").isNotNull())
    first = ids.groupBy("ecosystem", "package", "id").agg(F.min("position").alias("first_pos"))
    shadowed = (ids.join(first, ["ecosystem", "package", "id"])
                .where(F.col("first_pos") < F.col("position"))
                .select(*KEY).distinct())
    return rows.join(shadowed, KEY, "left_anti")


def _is_type(vector_type: str):
    return lambda entry: entry["type"] == vector_type


def rate_advisories(entries: DataFrame, v4_scores: DataFrame | None = None) -> DataFrame:
    """ecosystem, package, position, vector_type, vector, base_score, severity.

    The vector is the first of the newest available type. Version 2 and 3
    vectors are scored by formula; version 4 vectors by the optional
    ``v4_scores`` table (vector, score), else the score is null.
    """
    sev = F.col("v")["severity"]
    firsts = [F.try_element_at(F.filter(sev, _is_type(t)), F.lit(1)) for t in VECTOR_PREFERENCE]
    chosen = F.coalesce(*firsts)
    rated = entries.select(*KEY, chosen["type"].alias("vector_type"),
                           chosen["score"].alias("vector"))
    rated = with_base_score(rated, "vector_type", "vector", "_formula")
    score = F.col("_formula")
    if v4_scores is not None:
        v4 = v4_scores.select(F.col("vector").alias("_v4_vector"),
                              F.col("score").cast("double").alias("_v4_score"))
        rated = rated.join(broadcast_if_small(v4),
                           (F.col("vector_type") == "CVSS_V4") & (F.col("vector") == F.col("_v4_vector")),
                           "left")
        score = F.coalesce(score, F.round(F.col("_v4_score"), 1))
    return rated.select(*KEY, "vector_type", "vector", score.alias("base_score"),
                        severity_band(score).alias("severity"))


def fix_times(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) advisory rows.

    accepted: ecosystem, package, position, published_on, fixed_on,
    days_to_fix (whole days, truncated toward zero; fixed time is the last
    modification). rejected: rows without a readable ISO-8601 published
    time, with the raw value.
    """
    timed = rows.select(*KEY, "published", "modified",
                        parse_iso_datetime(F.col("published")).alias("published_on"),
                        parse_iso_datetime(F.col("modified")).alias("fixed_on"))
    accepted = timed.where(F.col("published_on").isNotNull()).select(
        *KEY, "published_on", "fixed_on",
        whole_days_between(F.col("fixed_on"), F.col("published_on")).alias("days_to_fix"))
    rejected = timed.where(F.col("published_on").isNull()).select(
        *KEY, "published", F.lit("unreadable_published").alias("reason"))
    return accepted, rejected


def advisory_stats(kept: DataFrame, accepted: DataFrame, rated: DataFrame, as_of,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, package, median_days_to_fix, n_recent, n_recent_severe per
    package with a kept, dated advisory."""
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {policy.recent_advisory_days} DAYS")
    joined = (kept.select(*KEY).join(accepted, KEY)
              .join(rated.select(*KEY, "base_score"), KEY, "left"))
    recent = F.col("published_on") > cutoff
    return joined.groupBy("ecosystem", "package").agg(
        F.floor(F.median("days_to_fix")).cast("long").alias("median_days_to_fix"),
        F.count_if(recent).alias("n_recent"),
        F.count_if(recent & (F.col("base_score") >= policy.severe_score)).alias("n_recent_severe"))


def fix_time_quantiles(kept: DataFrame, accepted: DataFrame) -> DataFrame:
    """ecosystem, n, p50, p90, p99 of days to fix (approximate, rank error
    well under one percent)."""
    values = kept.select(*KEY).join(accepted, KEY).where(F.col("days_to_fix").isNotNull())
    q = F.percentile_approx("days_to_fix", [0.5, 0.9, 0.99], 10000)
    return (values.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ecosystem", "n", *[F.col("q")[i].cast("long").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])]))


def next_releases(dated: DataFrame, history: DataFrame) -> DataFrame:
    """ecosystem, package, position, advisory_id, published_on, next_version,
    released_at, days_to_release: the earliest release after each advisory,
    null where none followed; ties take the least version.

    Both are sorted together, once per package, so the work grows with their number, not with all pairs.
    """
    releases = history.where(F.col("released_at").isNotNull()).select(
        "ecosystem", F.col("name").alias("package"), F.col("released_at").alias("at"),
        F.struct("released_at", "version").alias("release"))
    rows = dated.withColumn("at", F.col("published_on")).unionByName(releases, allowMissingColumns=True)
    # From the latest row backwards, the last release passed is the next one. An advisory precedes releases of its own moment.
    backwards = (Window.partitionBy("ecosystem", "package")
                 .orderBy(F.col("at").desc(), F.col("release").isNotNull(), F.col("release.version").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("next", F.last("release", ignorenulls=True).over(backwards)).where("release IS NULL")
    return found.select(*KEY, "advisory_id", "published_on", F.col("next.version").alias("next_version"),
                        F.col("next.released_at").alias("released_at"),
                        floor_days_between(F.col("next.released_at"), F.col("published_on")).alias("days_to_release"))
