"""Registry reports: package tables, dependencies, declared licenses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import packages as P
from ..sources import registry as R
from .common import documents, inputs, stored_documents


def registry_rejects(spark: SparkSession, root: str) -> DataFrame:
    return R.registry_rejects(inputs(spark, root).registry_raw)


def all_packages(spark: SparkSession, root: str) -> DataFrame:
    return P.all_packages(documents(spark, root))


def pypi_packages(spark: SparkSession, root: str) -> DataFrame:
    return P.pypi_packages(documents(spark, root))


def npm_packages(spark: SparkSession, root: str) -> DataFrame:
    return P.npm_packages(documents(spark, root))


def conda_packages(spark: SparkSession, root: str) -> DataFrame:
    return P.conda_packages(documents(spark, root))


def resolve_source_urls(spark: SparkSession, root: str) -> DataFrame:
    return P.resolve_source_urls(documents(spark, root))


def dependency_edges(spark: SparkSession, root: str) -> DataFrame:
    return P.dependency_edges(documents(spark, root))


def declared_licenses(spark: SparkSession, root: str) -> DataFrame:
    return P.declared_licenses(documents(spark, root))


def conda_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return P.conda_dependencies(documents(spark, root))


def conda_downloads(spark: SparkSession, root: str) -> DataFrame:
    return P.conda_downloads(documents(spark, root))


def release_dates(spark: SparkSession, root: str) -> DataFrame:
    return P.release_dates(documents(spark, root))


def source_worklist(spark: SparkSession, root: str) -> DataFrame:
    return P.source_worklist(P.all_packages(documents(spark, root)))


def declared_family() -> Column:
    """License family that a package row declares, '(none)' without one."""
    family = F.when(F.col("ecosystem") != "conda", F.col("license_kind"))
    return F.when(family.isNull() | (family == ""), "(none)").otherwise(family)


def declared_license_distribution(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, family, n_packages: how declared license families spread,
    '(none)' for packages without one."""
    t = P.package_table(documents(spark, root)).where(F.col("status") == "ok")
    return t.groupBy("ecosystem", declared_family().alias("family")).agg(F.count(F.lit(1)).alias("n_packages"))


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of every package, with its release time."""
    return P.release_history(documents(spark, root))


def release_cadence(spark: SparkSession, root: str) -> DataFrame:
    """How often each package is released, and whether that slows down."""
    return P.release_cadence(P.release_history(documents(spark, root)))


def dependency_fanin(spark: SparkSession, root: str) -> DataFrame:
    """ecosystem, dep_key, n_dependents, n_edges, resolved: how many packages
    declare each dependency name."""
    from ..operators.provenance import name_key
    docs = stored_documents(spark, root)
    edges = P.dependency_edges(docs).select("ecosystem", "package", "dep_name").unionByName(
        P.conda_dependencies(docs).select(F.lit("conda").alias("ecosystem"), "package", "dep_name"))
    keyed = edges.select("ecosystem", "package", name_key(F.col("ecosystem"), F.col("dep_name")).alias("dep_key"))
    agg = keyed.groupBy("ecosystem", "dep_key").agg(
        F.count_distinct("package").alias("n_dependents"), F.count(F.lit(1)).alias("n_edges"))
    known = (P.all_packages(docs).where(F.col("status") == "ok")
             .select("ecosystem", name_key(F.col("ecosystem"), F.col("name")).alias("dep_key"))
             .distinct().withColumn("resolved", F.lit(True)))
    return (agg.join(known, ["ecosystem", "dep_key"], "left")
            .select("ecosystem", "dep_key", "n_dependents", "n_edges",
                    F.coalesce("resolved", F.lit(False)).alias("resolved")))


def request_effective_sources(spark: SparkSession, root: str) -> DataFrame:
    """request_id, ecosystem, package_name, source_url, origin, package_status:
    the repository each score request should analyse."""
    inp = inputs(spark, root)
    return effective_sources(inp.requests, P.all_packages(documents(spark, root)))


def effective_sources(requests: DataFrame, packages: DataFrame) -> DataFrame:
    pk = packages.select(F.col("ecosystem"), F.col("name").alias("package_name"),
                         F.col("source_url").alias("_registry"), F.col("status").alias("_status"))
    j = requests.join(pk, ["ecosystem", "package_name"], "left")
    own = F.col("source_url")
    supported = F.col("ecosystem").isin(R.ECOSYSTEMS)
    has_own = own.isNotNull() & (own != "")
    has_reg = F.col("_registry").isNotNull() & (F.col("_registry") != "")
    origin = (F.when(~supported, "rejected").when(has_own, "override")
              .when(has_reg, "registry").otherwise("none"))
    source = (F.when(~supported, F.lit(None)).when(has_own, own)
              .when(has_reg, F.col("_registry")))
    return j.select("request_id", "ecosystem", "package_name", source.alias("source_url"),
                    origin.alias("origin"), F.coalesce("_status", F.lit("unknown")).alias("package_status"))
