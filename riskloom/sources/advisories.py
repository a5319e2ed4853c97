"""OSV advisory responses: the current response per package and its rows.

Only PyPI and npm packages are checked, by name, so advisories of every
version count. A package whose check failed is reported, never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .registry import is_json_object, latest_per_key

CHECKED_ECOSYSTEMS = ["pypi", "npm"]

OSV_SCHEMA = ("vulns array<struct<id: string, aliases: array<string>, published: string, "
              "modified: string, severity: array<struct<type: string, score: string>>>>")


def good_response(status, body):
    return (status == 200) & is_json_object(body)


def good_responses(raw: DataFrame) -> DataFrame:
    """ecosystem, name, fetched_at, body: the successful responses of checked packages."""
    good = raw.where(F.col("ecosystem").isin(CHECKED_ECOSYSTEMS)
                     & good_response(F.col("http_status"), F.col("body")))
    return good.select("ecosystem", "name", "fetched_at", "body")


def current_responses(raw: DataFrame) -> DataFrame:
    """The latest successful response of each checked package (ties keep the greatest body)."""
    return latest_per_key(good_responses(raw), ["ecosystem", "name"])


def advisory_entries(raw: DataFrame) -> DataFrame:
    """One row per package and advisory of its current response, in
    response order, with the parsed entry in ``v``."""
    return response_entries(current_responses(raw))


def response_entries(responses: DataFrame, *others: str) -> DataFrame:
    """The parsed entries of responses, with further columns of theirs."""
    parsed = responses.select("ecosystem", F.col("name").alias("package"), *others,
                              F.from_json("body", OSV_SCHEMA)["vulns"].alias("vulns"))
    return parsed.select("ecosystem", "package", *others,
                         F.posexplode("vulns").alias("position", "v"))


def advisory_rows(raw: DataFrame) -> DataFrame:
    """ecosystem, package, position, advisory_id, aliases, published,
    modified, n_severity."""
    return rows_of_entries(advisory_entries(raw))


def rows_of_entries(entries: DataFrame) -> DataFrame:
    """The flat advisory rows of parsed entries (see ``advisory_rows``)."""
    v = F.col("v")
    return entries.select(
        "ecosystem", "package", F.col("position").cast("int"),
        v["id"].alias("advisory_id"),
        F.array_join(F.array_sort(F.coalesce(v["aliases"], F.array().cast("array<string>"))), ",")
        .alias("aliases"),
        v["published"].alias("published"),
        v["modified"].alias("modified"),
        F.coalesce(F.size(v["severity"]), F.lit(0)).cast("int").alias("n_severity"),
    )


def advisory_check_failures(raw: DataFrame) -> DataFrame:
    """ecosystem, package, reason for packages whose advisory check failed:
    unsupported_ecosystem, fetch_failed or malformed_body."""
    flags = raw.groupBy("ecosystem", "name").agg(
        F.max(good_response(F.col("http_status"), F.col("body"))).alias("has_good"),
        F.max(F.col("http_status") == 200).alias("has_200"))
    reason = (F.when(~F.col("ecosystem").isin(CHECKED_ECOSYSTEMS), "unsupported_ecosystem")
              .when(~F.col("has_200"), "fetch_failed")
              .when(~F.col("has_good"), "malformed_body"))
    return (flags.select("ecosystem", F.col("name").alias("package"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
