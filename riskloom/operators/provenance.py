"""Package-to-repository rules: published name and release skew, declared
license against repository licenses.

Both rules are equi-joins against de-duplicated per-repository keys, so a
repository publishing hundreds of packages never pairs every package with
every destination or license file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, fold_python_name
from ..functions.times import MICROS_PER_DAY, micros_between
from ..policy import DEFAULT_POLICY, Policy


def name_key(ecosystem: Column, name: Column) -> Column:
    """Comparison key of a package name: folded for PyPI, exact otherwise."""
    return F.when(ecosystem == "pypi", fold_python_name(name)).otherwise(name)


def destination_keys(destinations: DataFrame) -> DataFrame:
    """source_url, d_ecosystem, d_key of each published destination."""
    eco = F.substring_index(F.col("destination"), "/", 1)
    name = F.expr("substring(destination, instr(destination, '/') + 1)")
    return destinations.select("source_url", eco.alias("d_ecosystem"),
                               name_key(eco, name).alias("d_key")).distinct()


def provenance_codes(packages: DataFrame, destinations: DataFrame, facts: DataFrame,
                     policy: Policy = DEFAULT_POLICY, key: str = "_pkg", moment: tuple[str, ...] = ()) -> DataFrame:
    """key, provenance_codes for packages (key, ecosystem, name, source_url,
    release_date) whose repository is usable; ``moment`` names further columns
    that packages and facts have in common."""
    keys = destination_keys(destinations)
    any_dest = (keys.select("source_url", F.col("d_ecosystem").alias("ecosystem")).distinct()
                .withColumn("_any", F.lit(True)))
    match = keys.select("source_url", F.col("d_ecosystem").alias("ecosystem"),
                        F.col("d_key").alias("_key"), F.lit(True).alias("_match"))
    p = packages.select(key, "ecosystem", "name", "source_url", *moment, "release_date",
                        name_key(F.col("ecosystem"), F.col("name")).alias("_key"))
    p = p.join(any_dest, ["source_url", "ecosystem"], "left")
    p = p.join(match, ["source_url", "ecosystem", "_key"], "left")
    p = p.join(facts.select("source_url", *moment, "latest_commit"), ["source_url", *moment], "left")
    skew = F.lit(policy.release_skew_days * MICROS_PER_DAY)
    rel, last = F.col("release_date"), F.col("latest_commit")
    codes = F.array_compact(F.array(
        F.when(F.col("_any").isNull(), F.lit("NO_PROJECT_NAME")),
        F.when(F.col("_any") & F.col("_match").isNull(), F.lit("PACKAGE_NAME_MISMATCH")),
        F.when(micros_between(last, rel) > skew, F.lit("PACKAGE_SKEW_NOT_UPDATED")),
        F.when(micros_between(rel, last) > skew, F.lit("PACKAGE_SKEW_NOT_RELEASED"))))
    return p.select(key, F.array_sort(codes).alias("provenance_codes"))


def license_consistency_codes(packages: DataFrame, identified: DataFrame,
                              policy: Policy = DEFAULT_POLICY, key: str = "_pkg") -> DataFrame:
    """key, consistency_code for packages (key, source_url, license_text,
    license_kind) whose repository is usable."""
    known = identified.where(F.col("kind") != "Unknown")
    kinds = (known.select("source_url", F.col("kind").alias("license_kind")).distinct()
             .withColumn("_by_kind", F.lit(True)))
    fps = (known.where(F.col("fingerprint").isNotNull())
           .select("source_url", F.col("fingerprint").alias("_declared_fp")).distinct()
           .withColumn("_by_fp", F.lit(True)))
    p = packages.select(key, "source_url", "license_text", "license_kind",
                        F.md5(collapse_ws(F.col("license_text")).cast("binary")).alias("_declared_fp"))
    p = p.join(kinds, ["source_url", "license_kind"], "left")
    p = p.join(fps, ["source_url", "_declared_fp"], "left")
    text = F.col("license_text")
    matched = F.col("_by_kind").isNotNull() | F.col("_by_fp").isNotNull()
    code = (F.when(text.isNull() | (text == ""), "PACKAGE_NO_LICENSE")
            .when(matched, F.lit(None).cast("string"))
            .when(F.length(text) > policy.long_declared_license_chars, "PACKAGE_LICENSE_NOT_SPDX_ID")
            .otherwise("PACKAGE_LICENSE_MISMATCH"))
    return p.select(key, code.alias("consistency_code"))
