"""Whole-run reports: the dated ecosystem snapshot, repository profiles,
project roll-ups and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import lookups as LK
from ..operators.verdicts import verdict_columns
from ..policy import DEFAULT_POLICY, Policy
from ..sources.catalog import CATEGORIES, DIMENSIONS, category_name
from ..sources.snapshots import scratch_folder, write_snapshot, read_snapshot
from ..functions.times import as_of_literal
from .common import DEFAULT_AS_OF, inputs
from . import scoring as SC


def _verdict_rows(run: SC.ScoringRun) -> DataFrame:
    return run.notes.select("ecosystem", "name", "status", "source_url", "note_codes",
                            *verdict_columns(F.col("note_codes")))


def score_ecosystem_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             snapshot_date: str = "2027-01-01", store: str | None = None,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole batch run: score every package, write the dated report
    snapshot (partitioned by date and ecosystem) and return it as read back."""
    run = SC.scoring_run(spark, root, as_of, policy)
    report = _verdict_rows(run).select(
        "ecosystem", "name", "status", "source_url",
        F.array_join("note_codes", ",").alias("notes"),
        *[c for n, _, _ in DIMENSIONS for c in (n, f"{n}_notes")])
    store = store or scratch_folder(spark, "score-snapshots")
    write_snapshot(report, store, snapshot_date)
    return read_snapshot(spark, store, snapshot_date, report.schema)


def build_source_profiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One profile per repository named by a package: triage, commit facts,
    every identified license and the package names its manifests declare."""
    inp = inputs(spark, root)
    from ..operators import packages as P
    from ..sources.registry import package_documents
    links = P.source_worklist(P.all_packages(package_documents(inp.registry_raw)))
    repos = SC.repository_tables(links, inp, as_of, policy)
    return (repos.notes.join(SC.source_details(repos), "source_url", "left")
            .select("source_url", "triage", "has_commits", "first_commit", "latest_commit",
                    "recent_authors", "peak", F.coalesce("licenses", F.array()).alias("licenses"),
                    F.coalesce("package_names", F.array()).alias("package_names"),
                    F.array_join("repo_codes", ",").alias("repository_notes")))


def project_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One record per repository: the packages that name it and the worst
    verdict per dimension among them, with the package holding it. The list
    holds names only; it is one value, so it grows with the packages of a
    shared repository."""
    v = _verdict_rows(SC.scoring_run(spark, root, as_of, policy)).where(F.col("source_url").isNotNull())
    rank = {n: F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), F.col(n)) - 1
            for n, _, _ in DIMENSIONS}
    aggs = [F.count(F.lit(1)).alias("n_packages"),
            F.sort_array(F.collect_list(F.struct("ecosystem", "name"))).alias("packages")]
    for n, _, _ in DIMENSIONS:
        aggs.append(F.max(rank[n]).alias(f"_{n}"))
        aggs.append(F.max_by(F.concat_ws("/", "ecosystem", "name"),
                             F.struct(rank[n], F.col("name"))).alias(f"worst_{n}_package"))
    g = v.groupBy("source_url").agg(*aggs)
    return g.select("source_url", "n_packages", "packages",
                    *[category_name(F.col(f"_{n}")).alias(f"worst_{n}") for n, _, _ in DIMENSIONS],
                    *[f"worst_{n}_package" for n, _, _ in DIMENSIONS])


def verdict_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, dimension, category, n_packages, share; 'all' rows cover
    every package."""
    v = _verdict_rows(SC.scoring_run(spark, root, as_of, policy))
    stacked = v.select("ecosystem", F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(n).alias("category"))
        for n, _, _ in DIMENSIONS])).alias("d")).select("ecosystem", "d.*")
    both = stacked.unionByName(stacked.withColumn("ecosystem", F.lit("all")))
    counts = both.groupBy("ecosystem", "dimension", "category").agg(F.count(F.lit(1)).alias("n_packages"))
    totals = both.where(F.col("dimension") == "maturity").groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, "ecosystem")
            .select("ecosystem", "dimension", "category", "n_packages",
                    (F.col("n_packages") / F.col("_total")).alias("share")))


def approx_recent_authors_by_host(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """host, authors (HyperLogLog estimate, 1% standard error), n_commits:
    human commit authors of the last year per code-hosting host."""
    commits = A.human_commits(inputs(spark, root).commits, policy)
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {policy.recent_days} DAYS")
    recent = commits.where(F.col("authored_at") > cutoff)
    after_scheme = F.substring(F.col("source_url"), F.instr(F.col("source_url"), "://") + 3, 1 << 30)
    host = F.lower(F.substring_index(after_scheme, "/", 1))
    return (recent.groupBy(host.alias("host"))
            .agg(F.approx_count_distinct("email", 0.01).cast("double").alias("authors"),
                 F.count(F.lit(1)).alias("n_commits")))


def recent_packages(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return LK.recent_packages(inputs(spark, root).lookups, k)


def lookup_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return LK.lookup_daily_stats(inputs(spark, root).lookups)
