"""License and manifest reports over repository files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import licenses as L
from ..operators import manifests as M
from ..operators import packages as P
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from .common import documents, inputs
from .registry import declared_family


def repo_file_scan(spark: SparkSession, root: str) -> DataFrame:
    return L.repo_file_scan(inputs(spark, root).repo_files)


def rank_license_files(spark: SparkSession, root: str, limit: int = DEFAULT_POLICY.max_license_files) -> DataFrame:
    return L.rank_license_files(inputs(spark, root).repo_files, limit)


def license_files(spark: SparkSession, root: str, limit: int = DEFAULT_POLICY.max_license_files) -> DataFrame:
    return L.license_files(inputs(spark, root).repo_files, limit)


def normalize_license_corpus(spark: SparkSession, root: str) -> DataFrame:
    return L.normalize_license_corpus(license_files(spark, root))


def match_spdx(spark: SparkSession, root: str) -> DataFrame:
    inp = inputs(spark, root)
    return L.match_spdx(L.license_files(inp.repo_files), inp.license_templates)


def match_similar(spark: SparkSession, root: str,
                  threshold: float = DEFAULT_POLICY.similarity_threshold) -> DataFrame:
    inp = inputs(spark, root)
    return L.match_similar(L.license_files(inp.repo_files), inp.license_templates, threshold)


def identify_licenses(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    inp = inputs(spark, root)
    return L.identify_licenses(inp.repo_files, inp.license_templates, policy)


def license_diffs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    inp = inputs(spark, root)
    return L.license_diffs(inp.repo_files, inp.license_templates, policy)


def legal_notes(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, notes: legal codes of each successfully cloned repository."""
    inp = inputs(spark, root)
    repos = A.cloned_repositories(inp.clone_log)
    files = inp.repo_files.join(repos, "source_url", "left_semi")
    identified = L.identify_licenses(files, inp.license_templates, policy)
    codes = L.legal_codes(identified, repos)
    return codes.select("source_url", F.array_join("legal_codes", ",").alias("notes"))


def manifest_names(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_names(inputs(spark, root).repo_files)


def package_destinations(spark: SparkSession, root: str) -> DataFrame:
    files = inputs(spark, root).repo_files
    return M.package_destinations(M.manifest_names(files), files)


def license_kind_inventory(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, kind, n_files, n_packages, agrees: license families that a
    cloned repository's files hold against those its packages declare."""
    inp = inputs(spark, root)
    repos = materialize(A.cloned_repositories(inp.clone_log), "cloned_repositories")
    files = inp.repo_files.join(repos, "source_url", "left_semi")
    found = (L.identify_licenses(files, inp.license_templates, policy)
             .groupBy("source_url", "kind").agg(F.count(F.lit(1)).alias("n_files")))
    packages = (P.package_table(documents(spark, root)).where("status = 'ok'")
                .join(repos, "source_url", "left_semi"))
    declared = (packages.groupBy("source_url", declared_family().alias("kind"))
                .agg(F.count(F.lit(1)).alias("n_packages")))
    both = found.join(declared, ["source_url", "kind"], "full")
    agrees = F.col("n_files").isNotNull() & F.col("n_packages").isNotNull() & ~F.col("kind").isin("Unknown", "(none)")
    return both.select("source_url", "kind", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                       F.coalesce("n_packages", F.lit(0)).alias("n_packages"), agrees.alias("agrees"))
