"""Incremental refresh: which stored results are stale, and upserts that
never let a failure replace a stored success."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import as_of_literal, floor_days_between
from ..sources.registry import latest_per_key
from .triage import latest_clone

STORABLE_STATUS = [200, 404]


def age_days(ts, as_of):
    return floor_days_between(as_of_literal(as_of), ts)


def stored_fetches(raw: DataFrame) -> DataFrame:
    """ecosystem, name, http_status, fetched_at, body: the storable fetch of
    each key (status 200 or 404, latest fetched_at, ties greatest body)."""
    storable = raw.where(F.col("http_status").isin(STORABLE_STATUS))
    return latest_per_key(storable.select("ecosystem", "name", "http_status", "fetched_at", "body"),
                          ["ecosystem", "name"])


def merge_snapshot(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` fetches into the ``old`` snapshot; failed fetches are
    ignored. Idempotent, and independent of how rows are split between
    the two inputs."""
    cols = ["ecosystem", "name", "http_status", "fetched_at", "body"]
    return stored_fetches(old.select(*cols).unionByName(fresh.select(*cols)))


def stale_keys(wanted: DataFrame, stored: DataFrame, as_of, ttl_days: int = 1,
               force: bool = False) -> DataFrame:
    """ecosystem, name, reason for wanted keys to fetch again: forced,
    absent, or expired (age in whole days above ``ttl_days``)."""
    keys = wanted.select("ecosystem", "name").distinct()
    times = stored.groupBy("ecosystem", "name").agg(F.max("fetched_at").alias("_stored"))
    j = keys.join(times, ["ecosystem", "name"], "left")
    reason = (F.when(F.lit(force), "forced")
              .when(F.col("_stored").isNull(), "absent")
              .when(age_days(F.col("_stored"), as_of) > ttl_days, "expired"))
    return j.select("ecosystem", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def advisory_snapshot(raw: DataFrame, as_of, ttl_days: int = 7) -> DataFrame:
    """ecosystem, name, fetched_at, body, fresh: the newest 200 response per
    package and whether it is within its lifetime."""
    ok = raw.where(F.col("http_status") == 200).select("ecosystem", "name", "fetched_at", "body")
    latest = latest_per_key(ok, ["ecosystem", "name"])
    return latest.select("ecosystem", "name", "fetched_at", "body",
                         (age_days(F.col("fetched_at"), as_of) <= ttl_days).alias("fresh"))


def merge_clones(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per repository the newest successful clone of both tables, or the newest attempt if none succeeded."""
    columns = ["source_url", "exit_status", "stderr", "unsafe_protocol", "fetched_at"]
    good = F.coalesce((F.col("exit_status") == 0) & ~F.col("unsafe_protocol").eqNullSafe(True), F.lit(False))
    best = F.max(F.struct(good.alias("good"), "fetched_at", "exit_status", "unsafe_protocol", "stderr")).alias("best")
    return (old.select(*columns).unionByName(fresh.select(*columns)).groupBy("source_url").agg(best)
            .select("source_url", "best.*").select(*columns))


def source_snapshot(clone_log: DataFrame, as_of, ttl_days: int = 1) -> DataFrame:
    """source_url, stored_at, last_error_at, fresh: the newest successful
    clone per repository; failures are reported, never stored."""
    good = (F.col("exit_status") == 0) & ~F.col("unsafe_protocol").eqNullSafe(True)
    agg = clone_log.groupBy("source_url").agg(
        F.max(F.when(good, F.col("fetched_at"))).alias("stored_at"),
        F.max(F.when(~good, F.col("fetched_at"))).alias("last_error_at"))
    fresh = F.col("stored_at").isNotNull() & (age_days(F.col("stored_at"), as_of) <= ttl_days)
    return agg.select("source_url", "stored_at", "last_error_at", F.coalesce(fresh, F.lit(False)).alias("fresh"))


__all__ = ["stored_fetches", "merge_snapshot", "merge_clones", "stale_keys", "advisory_snapshot",
           "source_snapshot", "latest_clone"]
