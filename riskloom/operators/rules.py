"""Rule jobs: fact tables in, note codes out.

Each rule is a column expression over one row of facts, so rules for a
repository are evaluated once per repository before any join to the
(possibly many) packages it publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, Policy
from .activity import days_newer, days_older


def maturity_note(first_commit: Column, latest_commit: Column, as_of,
                  policy: Policy = DEFAULT_POLICY) -> Column:
    """NO_COMMITS, LAST_COMMIT_OVER_5_YEARS, LAST_COMMIT_OVER_A_YEAR,
    FIRST_COMMIT_THIS_YEAR, or null for a mature repository."""
    return (F.when(latest_commit.isNull(), "NO_COMMITS")
            .when(days_older(latest_commit, as_of, policy.legacy_days), "LAST_COMMIT_OVER_5_YEARS")
            .when(days_older(latest_commit, as_of, policy.recent_days), "LAST_COMMIT_OVER_A_YEAR")
            .when(days_newer(first_commit, as_of, policy.recent_days), "FIRST_COMMIT_THIS_YEAR"))


def health_codes(latest_commit: Column, peak: Column, recent_authors: Column,
                 policy: Policy = DEFAULT_POLICY) -> Column:
    """Array of health codes of a repository."""
    return F.when(latest_commit.isNull(), F.array(F.lit("NO_COMMITS"))).otherwise(
        F.array_compact(F.array(
            F.when(peak < policy.few_monthly_authors, F.lit("FEW_MAX_MONTHLY_AUTHORS")),
            F.when(recent_authors == 1, F.lit("ONE_AUTHOR_THIS_YEAR")))))


def maturity_notes(facts: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, note from repository facts (first/latest commit)."""
    return facts.select("source_url", maturity_note(
        F.col("first_commit"), F.col("latest_commit"), as_of, policy).alias("note"))


def health_notes(facts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, notes (sorted, comma-joined) from repository facts."""
    codes = health_codes(F.col("latest_commit"), F.col("peak"), F.col("recent_authors"), policy)
    return facts.select("source_url", F.array_join(F.array_sort(codes), ",").alias("notes"))


def security_codes(median_days: Column, n_recent: Column, n_recent_severe: Column,
                   policy: Policy = DEFAULT_POLICY) -> Column:
    return F.array_compact(F.array(
        F.when(median_days > policy.long_time_to_fix_days, F.lit("VULNERABILITIES_LONG_TIME_TO_FIX")),
        F.when(n_recent >= policy.many_recent_advisories, F.lit("VULNERABILITIES_RECENT")),
        F.when(n_recent_severe >= 1, F.lit("VULNERABILITIES_SEVERE"))))


def security_notes(stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ecosystem, package, notes from advisory statistics."""
    codes = security_codes(F.col("median_days_to_fix"), F.col("n_recent"),
                           F.col("n_recent_severe"), policy)
    return stats.select("ecosystem", "package",
                        F.array_join(F.array_sort(codes), ",").alias("notes"))
