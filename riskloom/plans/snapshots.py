"""Snapshot and freshness jobs: dated package snapshots, upserts that keep
stored successes, and the incremental refresh run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import as_of_literal
from ..operators import freshness as FR
from ..operators import packages as P
from ..operators.verdicts import verdict_columns
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources import advisories as SA
from ..sources import snapshots as S
from ..sources.catalog import DIMENSIONS
from ..sources.registry import package_documents
from ..sources.tables import FETCH_SCHEMA
from . import scoring
from .common import DEFAULT_AS_OF, documents, inputs

PACKAGE_SCHEMA = T.StructType([
    T.StructField("ecosystem", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("release_date", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("n_dependencies", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STORED_FETCH_SCHEMA = T.StructType([
    T.StructField("ecosystem", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def snapshot_round_trip(spark: SparkSession, root: str, snapshot_date: str = "2027-01-01",
                        store: str | None = None) -> DataFrame:
    """Write the package table as the snapshot of ``snapshot_date`` and read
    that date back with the package schema."""
    store = store or S.scratch_folder(spark, "package-snapshots")
    S.write_snapshot(P.all_packages(documents(spark, root)), store, snapshot_date)
    return S.read_snapshot(spark, store, snapshot_date, PACKAGE_SCHEMA)


def stale_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, ttl_days: int = 1,
               force: bool = False) -> DataFrame:
    inp = inputs(spark, root)
    wanted = inp.requests.select("ecosystem", F.col("package_name").alias("name"))
    stored = inp.registry_raw.where(F.col("http_status").isin(FR.STORABLE_STATUS))
    return FR.stale_keys(wanted, stored, as_of, ttl_days, force)


def registry_snapshot_merge(spark: SparkSession, root: str, cutoff: str = "2026-12-15 00:00:00",
                            store: str | None = None) -> DataFrame:
    """Store the fetches before ``cutoff``, then upsert the later ones into
    that stored snapshot, replacing it atomically; returns the result."""
    raw = inputs(spark, root).registry_raw
    before = F.col("fetched_at") < F.lit(cutoff).cast("timestamp")
    store = store or S.scratch_folder(spark, "registry-store")
    S.replace_store(FR.stored_fetches(raw.where(before)), store)
    old = S.read_store(spark, store, STORED_FETCH_SCHEMA)
    merged = FR.merge_snapshot(old, raw.where(~before | F.col("fetched_at").isNull()))
    S.replace_store(merged, store)
    return S.read_store(spark, store, STORED_FETCH_SCHEMA)


def advisory_snapshot_merge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            ttl_days: int = 7) -> DataFrame:
    return FR.advisory_snapshot(inputs(spark, root).advisories_raw, as_of, ttl_days)


def source_snapshot_merge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FR.source_snapshot(inputs(spark, root).clone_log, as_of)


SCORE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("ecosystem", "name")]
    + [T.StructField(name, T.StringType()) for name, _, _ in DIMENSIONS]
    + [T.StructField(f"{name}_notes", T.StringType()) for name, _, _ in DIMENSIONS]
    + [T.StructField(name, T.TimestampType()) for name in ("package_at", "advisories_at", "source_at", "scored_at")])
PACKAGE = ["ecosystem", "name"]
# Days for which stored packages, repositories and scores count as fresh, and advisories.
LIFETIME_DAYS = 1
ADVISORY_LIFETIME_DAYS = 7


def _stored(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The current version of a store, empty before its first one."""
    stored = S.read_store(spark, store, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _refreshed_fetches(raw: DataFrame, wanted: DataFrame, store: str, as_of, ttl_days: int) -> DataFrame:
    """The store of fetches after its stale keys took over newer landed ones."""
    stored = _stored(wanted.sparkSession, store, STORED_FETCH_SCHEMA)
    stale = materialize(FR.stale_keys(wanted, stored, as_of, ttl_days).select(*PACKAGE), "stale-keys")
    if not stale.isEmpty():
        S.replace_store(FR.merge_snapshot(stored, raw.join(stale, PACKAGE, "left_semi")), store)
    return _stored(wanted.sparkSession, store, STORED_FETCH_SCHEMA)


def _refreshed_packages(registry: DataFrame, store: str) -> DataFrame:
    """The store of package rows after those with another registry fetch were parsed again."""
    spark = registry.sparkSession
    schema = P.package_table(package_documents(registry)).schema
    stored = _stored(spark, store, schema)
    changed = registry.join(stored, [*PACKAGE, "fetched_at"], "left_anti")
    parsed = materialize(P.package_table(package_documents(changed.select(*[f.name for f in FETCH_SCHEMA.fields]))), "parsed-packages")
    if not parsed.isEmpty():
        S.replace_store(stored.join(parsed, PACKAGE, "left_anti").unionByName(parsed), store)
    return _stored(spark, store, schema)


def _refreshed_clones(clone_log: DataFrame, links: DataFrame, store: str, as_of) -> DataFrame:
    """The store of clone results after repositories without a fresh one took over newer attempts."""
    spark = links.sparkSession
    stored = _stored(spark, store, clone_log.schema)
    fresh = FR.source_snapshot(stored, as_of, LIFETIME_DAYS).where("fresh")
    newer = materialize(clone_log.join(links, "source_url", "left_semi").join(fresh, "source_url", "left_anti"), "newer-clones")
    if not newer.isEmpty():
        S.replace_store(FR.merge_clones(stored, newer), store)
    return _stored(spark, store, clone_log.schema)


def refresh_snapshots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, snapshot_date: str = "2027-01-01",
                      store: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Incremental run for the requested packages: the verdicts of each, and why it was scored again.

    Registry documents, advisories and clone results are stored apart, and only stale ones are taken
    anew from the landed tables; a failure never replaces a stored success. Each score keeps the times of
    what it was made from. A package is scored again if one of these has changed since, so a refreshed
    repository or advisory reaches exactly the packages it concerns, and if the score itself has expired.

    Every store is replaced as a whole or not at all, and what is left to do follows from the stores alone.
    A run that was stopped is therefore started again and ends in the same snapshot.

    Columns: ecosystem, name, the four verdicts and their notes, the times package_at, advisories_at,
    source_at and scored_at, and reason: new, package, advisories, source, expired, or null for a kept score.
    """
    inp = inputs(spark, root)
    store = store or S.scratch_folder(spark, "refresh")
    wanted = inp.requests.select("ecosystem", F.col("package_name").alias("name")).distinct()
    registry = _refreshed_fetches(inp.registry_raw, wanted, f"{store}/registry", as_of, LIFETIME_DAYS)
    good = SA.good_responses(inp.advisories_raw).withColumn("http_status", F.lit(200))
    advisories = _refreshed_fetches(good, wanted, f"{store}/advisories", as_of, ADVISORY_LIFETIME_DAYS)
    packages = _refreshed_packages(registry, f"{store}/packages").join(wanted, PACKAGE, "left_semi")
    inp.clone_log = clones = _refreshed_clones(inp.clone_log, P.source_worklist(packages).select("source_url"), f"{store}/sources", as_of)

    used = (packages.withColumnRenamed("fetched_at", "package_at")
            .join(advisories.select(*PACKAGE, F.col("fetched_at").alias("advisories_at")), PACKAGE, "left")
            .join(clones.select("source_url", F.col("fetched_at").alias("source_at")), "source_url", "left"))
    scores = _stored(spark, f"{store}/scores", SCORE_SCHEMA)
    before = scores.select(*PACKAGE, F.struct("package_at", "advisories_at", "source_at", "scored_at").alias("before"))
    reason = F.when(F.col("before").isNull(), "new")
    for cause in ("package", "advisories", "source"):
        reason = reason.when(~F.col(f"{cause}_at").eqNullSafe(F.col(f"before.{cause}_at")), cause)
    reason = reason.when(FR.age_days(F.col("before.scored_at"), as_of) > LIFETIME_DAYS, "expired")
    due = materialize(used.join(before, PACKAGE, "left").withColumn("reason", reason).where("reason IS NOT NULL").drop("before"), "due-packages")
    if not due.isEmpty():
        entries = materialize(SA.response_entries(advisories.join(due, PACKAGE, "left_semi")), "advisory_entries")
        repos = scoring.repository_tables(P.source_worklist(due), inp, as_of, policy)
        notes = scoring.package_notes_table(due, repos, scoring.entry_security(entries, as_of, policy), policy)
        scored = materialize(notes.select(*PACKAGE, *verdict_columns(F.col("note_codes")), "package_at", "advisories_at", "source_at",
                                          as_of_literal(as_of).alias("scored_at")), "new-scores")
        S.replace_store(scores.join(scored, PACKAGE, "left_anti").unionByName(scored), f"{store}/scores")
    S.write_snapshot(_stored(spark, f"{store}/scores", SCORE_SCHEMA), f"{store}/snapshots", snapshot_date)
    snapshot = S.read_snapshot(spark, f"{store}/snapshots", snapshot_date, SCORE_SCHEMA)
    return snapshot.join(due.select(*PACKAGE, "reason"), PACKAGE, "left")
