"""What changed between two scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import nonempty
from ..functions.times import as_of_literal
from ..operators import activity as A
from ..operators import packages as P
from ..operators.triage import triage_sources
from ..operators.verdicts import verdict_columns
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources import advisories as SA
from ..sources import registry as R
from ..sources.catalog import DIMENSIONS, category_rank
from ..sources.tables import Inputs
from . import scoring
from .common import DEFAULT_AS_OF, inputs


def verdicts_at(inp: Inputs, times: list[Column], policy: Policy = DEFAULT_POLICY) -> list[DataFrame]:
    """ecosystem, name, the four verdicts and their notes, as a run at each of ``times`` saw them.

    A run sees what was fetched, cloned and authored by its time, and repository files whole. Every
    landed table is read once: its rows are marked with the times at which they are current, and
    documents, responses and files that several times share are parsed once. Only the narrow
    tables made of them are evaluated per time.
    """
    def current(rows: DataFrame, state: int) -> DataFrame:
        return rows.where(F.array_contains("states", state)).drop("states")

    package = ["ecosystem", "name"]
    usable = R.flag_fetches(inp.registry_raw).where("reject IS NULL").select(*package, "fetched_at", "body", "http_status")
    docs = R.parsed_documents(R.latest_per_time(usable, package, times), "states")
    packages = materialize(P.package_table(docs, "states"), "packages-by-time")
    responses = R.latest_per_time(SA.good_responses(inp.advisories_raw), package, times)
    entries = materialize(SA.response_entries(responses, "states"), "advisories-by-time")
    clones = materialize(R.latest_per_time(inp.clone_log.select("source_url", "fetched_at", "exit_status", "unsafe_protocol", "stderr"),
                                           ["source_url"], times), "clones-by-time")
    triages = [materialize(triage_sources(P.source_worklist(current(packages, i)), current(clones, i)), "triage")
               for i in range(len(times))]
    cloned = triages[0].where("triage = 'ok'").select("source_url")
    for triage in triages[1:]:
        cloned = cloned.unionByName(triage.where("triage = 'ok'").select("source_url"))
    cloned = materialize(cloned.distinct(), "cloned-by-time")
    contents = scoring.repository_contents(cloned, inp, policy)
    commits = inp.commits.where("sha IS NOT NULL").join(cloned, "source_url", "left_semi")
    runs = []
    for i, days in enumerate(A.author_days_until(commits, times, policy)):
        facts = materialize(A.facts_of_days(days, times[i], policy), "repository_facts")
        repos = scoring.noted_repositories(triages[i], facts, *contents, times[i], policy)
        security = scoring.entry_security(current(entries, i), times[i], policy)
        notes = scoring.package_notes_table(current(packages, i), repos, security, policy)
        runs.append(materialize(notes.select(*package, *verdict_columns(F.col("note_codes"))), "verdicts"))
    return runs


def compare_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """ecosystem, name, dimension, old_category, new_category, notes_gained, notes_lost, worse: what
    differs between two runs, and all dimensions of packages that only the new one has."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("ecosystem", "name", F.array(*[
            F.struct(F.lit(dimension).alias("dimension"), F.col(dimension).alias("category"),
                     F.coalesce(F.split(nonempty(F.col(f"{dimension}_notes")), ","), F.array().cast("array<string>")).alias("notes"))
            for dimension, _, _ in DIMENSIONS]).alias(name))

    both = (side(new, "new").join(side(old, "old"), ["ecosystem", "name"], "left")
            .select("ecosystem", "name", F.posexplode("new").alias("at", "new"), F.get("old", F.col("at")).alias("old")))

    def only(notes: Column, others: Column) -> Column:
        return F.array_join(F.array_sort(F.array_except(notes, F.coalesce(others, F.array().cast("array<string>")))), ",")

    return (both.where(~F.col("new").eqNullSafe(F.col("old")))
            .select("ecosystem", "name", "new.dimension", F.col("old.category").alias("old_category"),
                    F.col("new.category").alias("new_category"),
                    only(F.col("new.notes"), F.col("old.notes")).alias("notes_gained"),
                    F.coalesce(only(F.col("old.notes"), F.col("new.notes")), F.lit("")).alias("notes_lost"),
                    (category_rank(F.col("new.category")) > category_rank(F.col("old.category"))).alias("worse")))


def verdict_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdicts and notes that changed in the ``days`` before ``as_of``, for better or worse."""
    now = as_of_literal(as_of)
    return compare_verdicts(*verdicts_at(inputs(spark, root), [now - F.make_dt_interval(F.lit(days)), now], policy))
