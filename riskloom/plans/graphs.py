"""Dependency graph reports: who depends on whom, and what they inherit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import graph as G
from ..operators import names as N
from ..operators import packages as P
from ..operators import rules
from ..operators.verdicts import verdict_columns, worst_categories
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from .common import DEFAULT_AS_OF, documents, inputs, stored_documents
from .repositories import repository_facts
from .scoring import ScoringRun, advisory_tables, scoring_run

STALE_NOTES = ["LAST_COMMIT_OVER_A_YEAR", "LAST_COMMIT_OVER_5_YEARS", "NO_COMMITS"]


def _graph(spark: SparkSession, root: str, docs: DataFrame | None = None):
    docs = stored_documents(spark, root) if docs is None else docs
    packages = materialize(P.all_packages(docs), "packages")
    graph = G.dependency_graph(packages, P.dependency_edges(docs), P.conda_dependencies(docs))
    ok = packages.where(F.col("status") == "ok").select("ecosystem", "name", "source_url")
    return ok, materialize(graph, "dependency_graph")


def transitive_dependents(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, name, n_direct, n_transitive, depth per ok package."""
    packages, graph = G.numbered(*_graph(spark, root))
    direct = graph.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_direct"))
    trans = G.reachability(graph).where(F.col("src") != F.col("dst")).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("n_transitive"), F.max("dist").alias("depth"))
    return (packages.join(direct, "id", "left").join(trans, "id", "left")
            .select("ecosystem", "name",
                    F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
                    F.coalesce("n_transitive", F.lit(0)).cast("long").alias("n_transitive"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth")))


def dependency_security_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, n_deps, n_exposed_direct, n_exposed_transitive: how many
    direct and transitive dependencies carry a security note."""
    packages, graph = G.numbered(*_graph(spark, root))
    sec = rules.security_notes(advisory_tables(inputs(spark, root).advisories_raw, as_of, policy).stats, policy)
    noted = sec.where(F.col("notes") != "").select("ecosystem", F.col("package").alias("name"))
    exposed = materialize(packages.join(noted, ["ecosystem", "name"], "left_semi")
                          .select(F.col("id").alias("dst"), F.lit(True).alias("_exp")), "exposed-packages")
    direct = (graph.join(exposed, "dst", "left").groupBy(F.col("src").alias("id"))
              .agg(F.count_if(F.col("_exp").isNotNull()).alias("n_exposed_direct")))
    trans = (G.reachability(graph).where(F.col("src") != F.col("dst")).join(exposed, "dst", "left")
             .groupBy(F.col("src").alias("id"))
             .agg(F.count(F.lit(1)).alias("n_deps"),
                  F.count_if(F.col("_exp").isNotNull()).alias("n_exposed_transitive")))
    return (packages.join(direct, "id", "left").join(trans, "id", "left")
            .select("ecosystem", "name",
                    F.coalesce("n_deps", F.lit(0)).cast("long").alias("n_deps"),
                    F.coalesce("n_exposed_direct", F.lit(0)).cast("long").alias("n_exposed_direct"),
                    F.coalesce("n_exposed_transitive", F.lit(0)).cast("long").alias("n_exposed_transitive")))


def stale_dependency_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, n_direct, n_stale: direct dependencies whose repository
    is stale, legacy or without human commits."""
    ok, graph = _graph(spark, root)
    maturity = rules.maturity_notes(repository_facts(spark, root, as_of, policy), as_of, policy)
    stale_urls = maturity.where(F.col("note").isin(STALE_NOTES)).select(
        F.col("source_url").alias("_dep_url"), F.lit(True).alias("_stale"))
    dep_urls = ok.select(F.col("ecosystem").alias("dst_eco"), F.col("name").alias("dst"),
                         F.col("source_url").alias("_dep_url"))
    j = (graph.join(dep_urls, ["dst_eco", "dst"], "left")
         .join(stale_urls, "_dep_url", "left"))
    return (j.groupBy(F.col("src_eco").alias("ecosystem"), F.col("src").alias("name"))
            .agg(F.count(F.lit(1)).alias("n_direct"),
                 F.count_if(F.col("_stale").isNotNull()).alias("n_stale")))


VERDICTS = ["maturity", "health_risk", "legal", "security"]


def _dependencies(graph: DataFrame) -> DataFrame:
    """node, next: each package and one that it depends on."""
    return graph.select(F.col("src").alias("node"), F.col("dst").alias("next"))


def _dependents(graph: DataFrame) -> DataFrame:
    """node, next: each package and one that depends on it."""
    return graph.select(F.col("dst").alias("node"), F.col("src").alias("next"))


def _scored_graph(spark: SparkSession, root: str, as_of, policy: Policy) -> tuple[ScoringRun, DataFrame, DataFrame]:
    """A scoring run with the numbered packages and dependency graph of the same documents."""
    docs = stored_documents(spark, root)
    return scoring_run(spark, root, as_of, policy, docs=docs), *G.numbered(*_graph(spark, root, docs))


def similar_package_names(spark: SparkSession, root: str) -> DataFrame:
    """Package names one typing slip apart, with how many packages depend on each.

    A name that hardly anyone depends on beside one that many do may be an imitation.
    """
    return N.similar_names(*_graph(spark, root))


def inherited_notes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, code, distance, dependency: every kind of finding among a package's direct
    and indirect dependencies, with the nearest dependency that has it."""
    run, packages, graph = _scored_graph(spark, root, as_of, policy)
    carried = (run.notes.select("ecosystem", "name", "note_codes").join(packages.select("ecosystem", "name", "id"), ["ecosystem", "name"])
               .select(F.col("id").alias("node"), F.explode("note_codes").alias("label")))
    found = G.nearest_carriers(materialize(carried, "carried-notes"), _dependencies(graph))
    return (found.join(packages.select(F.col("id").alias("carrier"), F.col("name").alias("dependency")), "carrier")
            .join(packages.select(F.col("id").alias("node"), "ecosystem", "name"), "node")
            .select("ecosystem", "name", F.col("label").alias("code"), F.col("dist").alias("distance"), "dependency"))


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, name, group_name, n_members, n_affected: packages that depend on each other in a
    circle, and how many others depend on any package of the circle."""
    packages, graph = G.numbered(*_graph(spark, root))
    groups = materialize(G.cycle_groups(_dependencies(graph)), "package-cycles")
    members = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    reached = G.spread(groups.select(F.col("component").alias("label"), "node"), _dependents(graph))
    affected = reached.groupBy(F.col("label").alias("component")).agg(F.count_if(F.col("dist") > 0).alias("n_affected"))
    return (groups.join(members, "component").join(affected, "component")
            .join(packages.select(F.col("id").alias("node"), "ecosystem", "name"), "node")
            .join(packages.select(F.col("id").alias("component"), F.col("name").alias("group_name")), "component")
            .select("ecosystem", "name", "group_name", "n_members", "n_affected"))


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, name of the packages that someone asked about."""
    return inputs(spark, root).requests.select("ecosystem", F.col("package_name").alias("name")).distinct()


def inventory_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, distance, n_users and verdicts of all that the requested packages rest on.

    distance is the fewest dependencies between a package and a requested one, n_users the number of
    other requested packages that need it.
    """
    run, packages, graph = _scored_graph(spark, root, as_of, policy)
    asked = packages.join(_inventory(spark, root), ["ecosystem", "name"], "left_semi").select(F.col("id").alias("node"))
    reached = G.spread(asked.select(F.col("node").alias("label"), "node"), _dependencies(graph))
    found = reached.groupBy("node").agg(F.min("dist").alias("distance"), F.count_if(F.col("dist") > 0).alias("n_users"))
    verdicts = run.notes.select("ecosystem", "name", *verdict_columns(F.col("note_codes"))[:len(VERDICTS)])
    return (packages.select("ecosystem", "name", F.col("id").alias("node")).join(found, "node")
            .select("ecosystem", "name", "distance", "n_users")
            .join(verdicts, ["ecosystem", "name"], "left"))


def inventory_rejects(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, name, n_requests: requested packages that no registry has."""
    ok = P.all_packages(documents(spark, root)).where("status = 'ok'")
    return (inputs(spark, root).requests.groupBy("ecosystem", F.col("package_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("n_requests")).join(ok, ["ecosystem", "name"], "left_anti"))


def critical_repositories(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, n_packages, n_dependents, n_repositories, the worst verdicts and recent_authors of each
    repository: how many packages and repositories elsewhere rest on what it publishes."""
    run, packages, graph = _scored_graph(spark, root, as_of, policy)
    # A repository goes by the least number of its packages.
    published = packages.where(F.col("source_url") != "").select(F.col("id").alias("node"), "source_url")
    repositories = materialize(published.groupBy("source_url").agg(F.min("node").alias("label")), "package-repositories")
    homes = materialize(published.join(repositories, "source_url").select("node", "label"), "package-homes")
    reached = G.spread(homes, _dependents(graph)).where("dist > 0")
    resting = (reached.join(homes.select("node", F.col("label").alias("home")), "node", "left")
               .groupBy("label").agg(F.count(F.lit(1)).alias("n_dependents"), F.count_distinct("home").alias("n_repositories"))
               .join(repositories, "label").drop("label"))
    own = run.notes.join(packages.select("ecosystem", "name"), ["ecosystem", "name"], "left_semi").where(F.col("source_url") != "")
    worst = own.select("source_url", *verdict_columns(F.col("note_codes"))).groupBy("source_url").agg(
        F.count(F.lit(1)).alias("n_packages"), *worst_categories(VERDICTS))
    commits = inputs(spark, root).commits.where(F.col("sha").isNotNull())
    authors = A.commit_activity(commits, as_of, policy).select("source_url", "recent_authors")
    return (worst.join(resting, "source_url", "left").join(authors, "source_url", "left")
            .select("source_url", "n_packages", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_dependents", "n_repositories")),
                    *VERDICTS, "recent_authors"))
