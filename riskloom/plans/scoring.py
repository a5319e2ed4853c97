"""The scoring pipeline: landed tables to per-package notes and verdicts.

Repository work (triage, commit facts, licenses, declared names) is done
once per distinct repository, then joined to the packages naming it on
``source_url``; a repository shared by many packages is a skewed key that
adaptive execution splits at the join.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import nonempty
from ..operators import activity as A
from ..operators import advisories as OA
from ..operators import licenses as L
from ..operators import manifests as M
from ..operators import packages as P
from ..operators import provenance as PR
from ..operators import rules
from ..operators.triage import triage_note, triage_sources
from ..operators.verdicts import verdict_columns
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from ..sources import advisories as SA
from ..sources.registry import package_documents
from ..sources.tables import Inputs
from .common import DEFAULT_AS_OF, stored_documents



def _empty() -> Column:
    return F.array().cast("array<string>")


@dataclass
class AdvisoryTables:
    rows: DataFrame
    kept: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    rated: DataFrame
    stats: DataFrame
    security: DataFrame
    failures: DataFrame


def advisory_tables(raw: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                    v4_scores: DataFrame | None = None) -> AdvisoryTables:
    # Parsed responses are written once; every later step reads them back.
    entries = materialize(SA.advisory_entries(raw), "advisory_entries")
    rows = materialize(SA.rows_of_entries(entries), "advisory_rows")
    kept = OA.dedupe_advisories(entries, rows)
    accepted, rejected = OA.fix_times(rows)
    rated = OA.rate_advisories(entries, v4_scores)
    stats = materialize(OA.advisory_stats(kept, accepted, rated, as_of, policy), "advisory_stats")
    security = rules.security_notes(stats, policy)
    return AdvisoryTables(rows, kept, accepted, rejected, rated, stats, security,
                          SA.advisory_check_failures(raw))


def entry_security(entries: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, package, notes: the security notes of parsed entries."""
    rows = SA.rows_of_entries(entries)
    accepted, _ = OA.fix_times(rows)
    stats = OA.advisory_stats(OA.dedupe_advisories(entries, rows), accepted, OA.rate_advisories(entries), as_of, policy)
    return rules.security_notes(stats, policy)


def advisory_table(raw: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                   v4_scores: DataFrame | None = None) -> DataFrame:
    """One row per package and surviving advisory: ids, dates, days to fix,
    vector and severity."""
    return surviving_advisories(advisory_tables(raw, as_of, policy, v4_scores))


def surviving_advisories(t: AdvisoryTables) -> DataFrame:
    """Advisories left after de-duplication, with dates, rating and days to fix."""
    key = OA.KEY
    return (t.kept.join(t.accepted, key, "left").join(t.rated, key, "left")
            .select(*key, "advisory_id", "aliases", "published", "published_on", "fixed_on",
                    "days_to_fix", "vector_type", "vector", "base_score", "severity"))


@dataclass
class RepositoryTables:
    triage: DataFrame          # source_url, triage
    facts: DataFrame           # source_url, first/latest commit, recent_authors, peak
    identified: DataFrame      # identify_licenses rows
    legal: DataFrame           # source_url, legal_codes
    destinations: DataFrame    # source_url, destination, path, rank
    notes: DataFrame           # source_url, triage, has_commits, repo_codes


def repository_tables(links: DataFrame, inp: Inputs, as_of,
                      policy: Policy = DEFAULT_POLICY) -> RepositoryTables:
    """All repository-level facts and notes for the links in ``links``."""
    triage = materialize(triage_sources(links, inp.clone_log), "triage")
    usable = triage.where(F.col("triage") == "ok").select("source_url")
    commits = inp.commits.where(F.col("sha").isNotNull()).join(usable, "source_url", "left_semi")
    facts = materialize(A.repository_facts(commits, as_of, policy), "repository_facts")
    return noted_repositories(triage, facts, *repository_contents(usable, inp, policy), as_of, policy)


def repository_contents(usable: DataFrame, inp: Inputs, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Identified licenses and published destinations of the repositories in ``usable``."""
    files = inp.repo_files.join(usable, "source_url", "left_semi")
    identified = materialize(L.identify_licenses(files, inp.license_templates, policy),
                             "identified_licenses")
    return identified, materialize(M.package_destinations(M.manifest_names(files), files), "package_destinations")


def noted_repositories(triage: DataFrame, facts: DataFrame, identified: DataFrame, destinations: DataFrame, as_of,
                       policy: Policy = DEFAULT_POLICY, moment: tuple[str, ...] = ()) -> RepositoryTables:
    """The tables of repositories with their notes as of one time; facts and contents may cover more
    repositories than ``triage`` finds usable. Where each repository is judged at several times,
    ``moment`` names the column of ``triage`` and ``facts`` that tells them apart."""
    usable = triage.where(F.col("triage") == "ok").select("source_url")
    legal = L.legal_codes(identified, usable.distinct() if moment else usable)
    j = (triage.join(facts.withColumn("_has_commits", F.lit(True)), ["source_url", *moment], "left")
         .join(legal, "source_url", "left"))
    ok = F.col("triage") == "ok"
    has_commits = F.col("_has_commits").isNotNull()
    repo_codes = (F.when(~ok, F.array(triage_note(F.col("triage"))))
                  .when(~has_commits, F.array(F.lit("REPO_EMPTY")))
                  .otherwise(F.concat(
                      F.array_compact(F.array(rules.maturity_note(
                          F.col("first_commit"), F.col("latest_commit"), as_of, policy))),
                      rules.health_codes(F.col("latest_commit"), F.col("peak"),
                                         F.col("recent_authors"), policy),
                      F.coalesce(F.col("legal_codes"), _empty()))))
    notes = materialize(j.select("source_url", *moment, "triage", has_commits.alias("has_commits"),
                                 "first_commit", "latest_commit", "recent_authors", "peak",
                                 repo_codes.alias("repo_codes")), "repository_notes")
    return RepositoryTables(triage, facts, identified, legal, destinations, notes)


def union_repository_tables(a: RepositoryTables, b: RepositoryTables) -> RepositoryTables:
    """Repository tables of two disjoint sets of links, combined."""
    return RepositoryTables(*[getattr(a, f.name).unionByName(getattr(b, f.name))
                              for f in fields(RepositoryTables)])


def package_key() -> Column:
    """Row key of a package: ecosystem and name joined by a separator that
    cannot occur in either."""
    return F.concat_ws("\u0000", F.col("ecosystem"), F.col("name"))


def package_notes_table(packages: DataFrame, repos: RepositoryTables, security: DataFrame,
                        policy: Policy = DEFAULT_POLICY, key: Column | None = None,
                        moment: tuple[str, ...] = ()) -> DataFrame:
    """Per package row: its columns plus triage and note_codes.

    ``packages`` carries ecosystem, name, status, source_url, release_date,
    license_text, license_kind; ``key`` identifies a row (ecosystem and
    name by default; a request id when one package is scored under several
    repository overrides). ``moment`` names the column that tells the times
    apart at which packages, repositories and security notes are judged.
    """
    key = package_key() if key is None else key
    pk = packages.withColumn("source_url", nonempty(F.col("source_url"))).withColumn("_pkg", key)
    full = materialize(pk.join(repos.notes, ["source_url", *moment], "left"), "package_sources")
    analysable = (F.col("triage") == "ok") & F.col("has_commits")
    # Package rules only for packages whose repository was analysed.
    eligible = full.where((F.col("status") == "ok") & analysable).select(
        "_pkg", "ecosystem", "name", "source_url", *moment, "release_date", "license_text", "license_kind")
    prov = PR.provenance_codes(eligible, repos.destinations, repos.facts, policy, moment=moment)
    cons = PR.license_consistency_codes(eligible, repos.identified, policy)
    sec = security.select("ecosystem", F.col("package").alias("name"), *moment,
                          F.split(nonempty(F.col("notes")), ",").alias("_sec"))
    j = (full.join(prov, "_pkg", "left").join(cons, "_pkg", "left")
         .join(sec, ["ecosystem", "name", *moment], "left"))
    security_codes = F.coalesce(F.col("_sec"), _empty())
    no_source = F.array(F.when(F.col("status") == "not_found", F.lit("NOT_OPEN_SOURCE"))
                        .otherwise(F.lit("NO_SOURCE_REPO_NOT_FOUND")))
    codes = (F.when(F.col("source_url").isNull(), no_source)
             .when(~analysable, F.concat(F.col("repo_codes"), security_codes))
             .otherwise(F.concat(F.col("repo_codes"),
                                 F.coalesce(F.col("provenance_codes"), _empty()),
                                 F.array_compact(F.array(F.col("consistency_code"))),
                                 security_codes)))
    drop = {"_pkg", "provenance_codes", "consistency_code", "_sec", "has_commits", "first_commit",
            "latest_commit", "recent_authors", "peak", "repo_codes"}
    cols = [c for c in j.columns if c not in drop]
    return j.select(*cols, F.array_sort(F.array_distinct(codes)).alias("note_codes"))


@dataclass
class ScoringRun:
    packages: DataFrame
    advisories: AdvisoryTables
    repos: RepositoryTables
    notes: DataFrame


def scoring_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                policy: Policy = DEFAULT_POLICY, overrides: DataFrame | None = None,
                v4_scores: DataFrame | None = None, docs: DataFrame | None = None) -> ScoringRun:
    """Build every table of a batch scoring run over the landed tables.

    Reports that need the registry documents for more than this pass them as ``docs``.
    """
    inp = Inputs(spark, root)
    packages = P.package_table(package_documents(inp.registry_raw) if docs is None else docs)
    if overrides is not None:
        packages = apply_overrides(packages, overrides)
    packages = materialize(packages, "packages")
    adv = advisory_tables(inp.advisories_raw, as_of, policy, v4_scores)
    links = P.source_worklist(packages)
    repos = repository_tables(links, inp, as_of, policy)
    notes = package_notes_table(packages, repos, adv.security, policy)
    return ScoringRun(packages, adv, repos, notes)


def apply_overrides(packages: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the registry link by a supplied one (ecosystem, name, source_url)."""
    o = overrides.where(nonempty(F.col("source_url")).isNotNull()).select(
        "ecosystem", "name", F.col("source_url").alias("_override"))
    return (packages.join(o, ["ecosystem", "name"], "left")
            .withColumn("source_url", F.coalesce("_override", "source_url")).drop("_override"))


def package_notes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, notes (sorted codes, comma-joined) per package."""
    run = scoring_run(spark, root, as_of, policy)
    return run.notes.select("ecosystem", "name", F.array_join("note_codes", ",").alias("notes"))


def verdicts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Four verdicts and their notes per package."""
    run = scoring_run(spark, root, as_of, policy)
    return run.notes.select("ecosystem", "name", *verdict_columns(F.col("note_codes")))


def _category(notes: Column, value: str, name: str) -> Column:
    return F.struct(F.col(value).alias("value"),
                    F.split(nonempty(F.col(f"{name}_notes")), ",").alias("notes"))


def source_details(repos: RepositoryTables) -> DataFrame:
    """source_url, licenses, package_names: what each repository's files declare.

    License files per repository are capped by the policy and names by its
    manifests, so both lists stay small enough for one row.
    """
    found = repos.identified.groupBy("source_url").agg(F.sort_array(F.collect_list(F.struct(
        "rank", *[c for c in repos.identified.columns if c not in ("source_url", "rank", "content")]))).alias("licenses"))
    names = (repos.destinations.groupBy("source_url", "destination").agg(F.min("rank").alias("rank"))
             .groupBy("source_url").agg(F.sort_array(F.collect_list(F.struct("rank", "destination"))).alias("_names"))
             .select("source_url", F.col("_names.destination").alias("package_names")))
    return found.join(names, "source_url", "full")


def package_dependencies(docs: DataFrame) -> DataFrame:
    """ecosystem, name, dependencies: each package's own dependency list, in document order."""
    listed = P.dependency_edges(docs).select(
        "ecosystem", F.col("package").alias("name"), "position", "dep_name", "specifiers", "extras", "environment_marker")
    conda = P.conda_dependencies(docs).select(
        F.lit("conda").alias("ecosystem"), F.col("package").alias("name"), "position", "dep_name",
        F.coalesce("specifier", F.lit("")).alias("specifiers"))
    return (listed.unionByName(conda, allowMissingColumns=True).groupBy("ecosystem", "name")
            .agg(F.sort_array(F.collect_list(F.struct(
                "position", "dep_name", "specifiers", "extras", "environment_marker"))).alias("dependencies")))


def score_report(run: ScoringRun, dependencies: DataFrame) -> DataFrame:
    """The full nested report per package: package, source, advisories and score."""
    v = run.notes.select("ecosystem", "name", "status", "source_url", "triage", "note_codes",
                         *verdict_columns(F.col("note_codes")))
    pk = run.packages.join(dependencies, ["ecosystem", "name"], "left").select(
        "ecosystem", "name",
        F.struct("version", "release_date", "source_url", F.col("license_text").alias("license"),
                 F.col("license_kind").alias("license_kind"), "n_dependencies",
                 F.coalesce("dependencies", F.array()).alias("dependencies"), "fetched_at").alias("package"))
    src = run.repos.notes.join(source_details(run.repos), "source_url", "left").select(
        "source_url",
        F.struct("source_url", "triage", "first_commit", "latest_commit", "recent_authors", "peak",
                 F.coalesce("licenses", F.array()).alias("licenses"),
                 F.coalesce("package_names", F.array()).alias("package_names")).alias("source"))
    details = surviving_advisories(run.advisories)
    listed = details.groupBy("ecosystem", "package").agg(F.sort_array(F.collect_list(F.struct(
        "position", *[c for c in details.columns if c not in OA.KEY]))).alias("advisories"))
    vul = (run.advisories.stats.join(run.advisories.failures, ["ecosystem", "package"], "full")
           .join(listed, ["ecosystem", "package"], "full")
           .select("ecosystem", F.col("package").alias("name"),
                   F.struct(F.col("reason").alias("check_error"), "median_days_to_fix", "n_recent", "n_recent_severe",
                            F.coalesce("advisories", F.array()).alias("advisories")).alias("vulnerabilities")))
    score = F.struct(
        *[_category(F.col("note_codes"), n, n).alias(n)
          for n in ["maturity", "health_risk", "legal", "security"]],
        F.col("note_codes").alias("notes"))
    return (v.join(pk, ["ecosystem", "name"], "left")
            .join(src, "source_url", "left")
            .join(vul, ["ecosystem", "name"], "left")
            .select("ecosystem", F.col("name").alias("package_name"), "status", "package",
                    "source", "vulnerabilities", score.alias("score")))


def score_packages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY, overrides: DataFrame | None = None) -> DataFrame:
    """The flagship report: one nested row per package, with an optional
    (ecosystem, name, source_url) override table."""
    docs = stored_documents(spark, root)
    return score_report(scoring_run(spark, root, as_of, policy, overrides, docs=docs), package_dependencies(docs))


def score_requests(requests: DataFrame, inp: Inputs, as_of=DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY,
                   packages: DataFrame | None = None,
                   security: DataFrame | None = None,
                   repos: RepositoryTables | None = None) -> DataFrame:
    """Score each request (request_id, ecosystem, package_name, source_url).

    The request's own link overrides the registry's; unsupported
    ecosystems are rejected; a package missing from the registry is scored
    as not found. Each request depends only on itself and the stored
    tables, so scoring requests in any split gives the same rows.
    ``packages``, ``security`` and ``repos`` may be passed in precomputed
    (a stream computes them once); repositories missing from ``repos``
    (links a request supplies) are analysed on the spot.
    Columns: request_id, ecosystem, package_name, origin, source_url,
    notes, and the four verdicts with their notes.
    """
    from .registry import effective_sources
    if packages is None:
        packages = materialize(P.package_table(package_documents(inp.registry_raw)), "packages")
    if security is None:
        security = advisory_tables(inp.advisories_raw, as_of, policy).security
    eff = effective_sources(requests, packages.select(*P.ALL_PACKAGES_COLUMNS))
    scored = eff.where(F.col("origin") != "rejected")
    rows = (scored.join(packages.select(F.col("ecosystem"), F.col("name").alias("package_name"),
                                        "release_date", "license_text", "license_kind"),
                        ["ecosystem", "package_name"], "left")
            .select("request_id", "ecosystem", F.col("package_name").alias("name"), "origin",
                    "source_url", "release_date", "license_text", "license_kind",
                    F.when(F.col("package_status") == "ok", "ok").otherwise("not_found").alias("status")))
    links = rows.where(F.col("source_url").isNotNull() & (F.col("source_url") != "")).select("source_url")
    if repos is None:
        repos = repository_tables(links, inp, as_of, policy)
    else:
        new_links = links.join(repos.triage.select("source_url"), "source_url", "left_anti")
        if not new_links.isEmpty():
            repos = union_repository_tables(repos, repository_tables(new_links, inp, as_of, policy))
    notes = package_notes_table(rows, repos, security, policy,
                                key=F.col("request_id").cast("string"))
    scored_out = notes.select("request_id", "ecosystem", F.col("name").alias("package_name"), "origin",
                              "source_url", F.array_join("note_codes", ",").alias("notes"),
                              *verdict_columns(F.col("note_codes")))
    rejected = eff.where(F.col("origin") == "rejected").select(
        "request_id", "ecosystem", "package_name", "origin", "source_url")
    return scored_out.unionByName(rejected, allowMissingColumns=True)


def score_request_batch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Batch scoring of every landed request."""
    inp = Inputs(spark, root)
    return score_requests(inp.requests, inp, as_of, policy)
