"""The package lookup log: recent packages and daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recent_packages(lookups: DataFrame, k: int = 8) -> DataFrame:
    """ecosystem, package_name, last_ts of the k packages most recently
    looked up successfully, newest first (ties by ecosystem, then name).

    The final ordering is a top-k: each partition keeps its best k rows.
    """
    latest = (lookups.where(F.col("package_status") == "ok")
              .groupBy("ecosystem", "package_name").agg(F.max("ts").alias("last_ts")))
    return latest.orderBy(F.desc("last_ts"), "ecosystem", "package_name").limit(k)


def lookup_daily_stats(lookups: DataFrame) -> DataFrame:
    """day, ecosystem, n_lookups, n_not_found, n_unknown_status, n_packages."""
    return lookups.groupBy(F.to_date("ts").alias("day"), "ecosystem").agg(
        F.count(F.lit(1)).alias("n_lookups"),
        F.count_if(F.col("package_status") == "not_found").alias("n_not_found"),
        F.count_if(F.col("package_status").isNull()).alias("n_unknown_status"),
        F.count_distinct("package_name").alias("n_packages"))
