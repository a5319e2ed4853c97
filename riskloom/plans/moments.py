"""Verdicts of single packages at any moment of the past.

A lookup service scores packages one at a time. To tell what each of those
scorings saw, every landed table is turned into its history once: package
documents, advisory responses and clone attempts with the time from which they
were current, and commits with what they changed. Any number of packages and
moments are then judged together, with the rules of a whole scoring run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import nonempty
from ..operators import activity as A
from ..operators import packages as P
from ..operators.triage import link_label, triage_label
from ..operators.verdicts import verdict_columns
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources import advisories as SA
from ..sources import registry as R
from ..sources.tables import Inputs
from . import scoring

PACKAGE = ["ecosystem", "name"]
# Separates a package name from a moment where one column has to hold both.
SEPARATOR = "\u0000"


@dataclass
class History:
    packages: DataFrame      # ecosystem, name, fetched_at and what the rules need of the document
    responses: DataFrame     # ecosystem, name, fetched_at, vulns
    clones: DataFrame        # source_url, fetched_at, exit_status, unsafe_protocol, stderr
    commits: DataFrame       # see activity.commit_events
    identified: DataFrame
    destinations: DataFrame


def versions(rows: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """One row per key and ``fetched_at``; of several the one with the greatest ``values``, in their order."""
    return (rows.groupBy(*keys, "fetched_at").agg(F.max(F.struct(*values)).alias("_row"))
            .select(*keys, "fetched_at", "_row.*"))


def current_at(moments: DataFrame, history: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``moments`` (keys, at) with the row of ``history`` that was the newest of its key at that time.

    Only keys and times are sorted, once for each key; the rows are joined afterwards.
    """
    asked = moments.select(*keys, "at").distinct()
    times = history.select(*keys, F.col("fetched_at").alias("at"), "fetched_at")
    # A row fetched at the very moment counts, as the range takes in equal times.
    until = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = (times.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
              .withColumn("fetched_at", F.max("fetched_at").over(until)).where("asked").drop("asked"))
    return newest.join(history, [*keys, "fetched_at"], how)


def landed_history(inp: Inputs, policy: Policy = DEFAULT_POLICY) -> History:
    usable = R.flag_fetches(inp.registry_raw).where("reject IS NULL")
    packages = materialize(P.package_table(R.parsed_documents(versions(usable, PACKAGE, "body", "http_status")))
                           .withColumn("source_url", nonempty(F.col("source_url"))), "package-history")
    responses = materialize(versions(SA.good_responses(inp.advisories_raw), PACKAGE, "body").select(
        *PACKAGE, "fetched_at", F.from_json("body", SA.OSV_SCHEMA)["vulns"].alias("vulns")), "response-history")
    clones = materialize(versions(inp.clone_log, ["source_url"], "exit_status", "unsafe_protocol", "stderr"), "clone-history")
    cloned = materialize(clones.where(triage_label(link_label(F.col("source_url"))) == "ok").select("source_url").distinct()
                         .join(packages.select("source_url"), "source_url", "left_semi"), "cloned-ever")
    commits = inp.commits.where("sha IS NOT NULL").join(cloned, "source_url", "left_semi")
    return History(packages, responses, clones, materialize(A.commit_events(commits, policy), "commit-events"),
                   *scoring.repository_contents(cloned, inp, policy))


def verdicts_at_moments(history: History, moments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, at, the four verdicts and their notes for each package and time in ``moments``.

    They are those of a whole run at that time over what had been fetched, cloned and authored by
    then. A package without a usable fetch at that time has no row.
    """
    packages = materialize(current_at(moments, history.packages, PACKAGE), "packages-at-moments")
    links = packages.where("source_url IS NOT NULL").select("source_url", "at")
    triage = materialize(current_at(links, history.clones, ["source_url"], "left").select(
        "source_url", "at", triage_label(link_label(F.col("source_url"))).alias("triage")), "triage-at-moments")
    facts = materialize(A.facts_at(history.commits, triage.where("triage = 'ok'")), "facts-at-moments")
    repos = scoring.noted_repositories(triage, facts, history.identified, history.destinations, F.col("at"), policy, ("at",))

    # The advisory rules know packages only, so each moment stands for a package of its own there.
    micros = F.unix_micros("at").cast("string")
    entries = materialize(current_at(moments, history.responses, PACKAGE).select(
        "ecosystem", F.concat_ws(SEPARATOR, "name", micros).alias("package"), F.posexplode("vulns").alias("position", "v")),
        "advisories-at-moments")
    at = F.timestamp_micros(F.substring_index("package", SEPARATOR, -1).cast("long"))
    security = scoring.entry_security(entries, at, policy).select(
        "ecosystem", F.substring_index("package", SEPARATOR, 1).alias("package"), at.alias("at"), "notes")
    notes = scoring.package_notes_table(packages, repos, security, policy,
                                        F.concat_ws(SEPARATOR, *PACKAGE, micros), ("at",))
    return notes.select(*PACKAGE, "at", *verdict_columns(F.col("note_codes")))
