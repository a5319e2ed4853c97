"""Reports of the package-to-repository rules on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import licenses as L
from ..operators import manifests as M
from ..operators import packages as P
from ..operators import provenance as PR
from ..operators.triage import triage_sources as _triage
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from .common import DEFAULT_AS_OF, documents, inputs
from .scoring import package_key


def triage_sources(spark: SparkSession, root: str) -> DataFrame:
    """source_url, triage for every repository named by an ok package."""
    links = P.source_worklist(P.all_packages(documents(spark, root)))
    return _triage(links, inputs(spark, root).clone_log)


def _usable_packages(spark: SparkSession, root: str):
    inp = inputs(spark, root)
    packages = materialize(P.package_table(documents(spark, root)), "packages")
    links = P.source_worklist(packages)
    usable = materialize(_triage(links, inp.clone_log).where(F.col("triage") == "ok")
                         .select("source_url"), "usable_sources")
    pk = (packages.where(F.col("status") == "ok").join(usable, "source_url", "left_semi")
          .withColumn("_pkg", package_key()))
    return inp, pk, usable


def provenance_notes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, notes: published name absent from the repository, or
    release and last commit more than a year apart."""
    inp, pk, usable = _usable_packages(spark, root)
    files = inp.repo_files.join(usable, "source_url", "left_semi")
    dest = M.package_destinations(M.manifest_names(files), files)
    commits = inp.commits.where(F.col("sha").isNotNull()).join(usable, "source_url", "left_semi")
    facts = A.repository_facts(commits, as_of, policy)
    codes = PR.provenance_codes(pk, dest, facts, policy)
    return (pk.select("_pkg", "ecosystem", "name").join(codes, "_pkg")
            .select("ecosystem", "name", F.array_join("provenance_codes", ",").alias("notes")))


def license_consistency_notes(spark: SparkSession, root: str,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, name, note: declared license missing or matching no
    repository license by family or fingerprint."""
    inp, pk, usable = _usable_packages(spark, root)
    files = inp.repo_files.join(usable, "source_url", "left_semi")
    identified = L.identify_licenses(files, inp.license_templates, policy)
    codes = PR.license_consistency_codes(pk, identified, policy)
    return (pk.select("_pkg", "ecosystem", "name").join(codes, "_pkg")
            .select("ecosystem", "name", F.col("consistency_code").alias("note")))
