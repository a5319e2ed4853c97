"""The note catalog: every finding code, its dimension group and category.

Codes and category names are the interface of the scores and stay fixed.
Categories are listed in rank order: a verdict is the highest-ranked
category among its notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ["Any", "Health", "Legal", "Maturity", "Security"]

# Verdict categories in rank order, 0 first.
CATEGORIES = ["Healthy", "Mature", "Caution Needed", "Moderate Risk", "High Risk",
              "Experimental", "Stale", "Legacy", "Placeholder", "Unknown", "Pending",
              "Error", "Not Open Source"]

# code, group, category, risk tag, description.
NOTES = [
    ("NO_SOURCE_UNSAFE_GIT_PROTOCOL", "Any", "Unknown", "OSS-RISK-9", "The repository link uses a transport that is refused"),
    ("REPO_EMPTY", "Any", "Placeholder", "OSS-RISK-9", "The repository has no readable history"),
    ("NO_SOURCE_REPO_NOT_FOUND", "Any", "Unknown", "OSS-RISK-9", "No repository could be found for the package"),
    ("NO_SOURCE_GIT_TIMEOUT", "Any", "Unknown", "OSS-RISK-9", "Cloning the repository timed out"),
    ("NO_SOURCE_OTHER_GIT_ERROR", "Any", "Unknown", "OSS-RISK-9", "Cloning the repository failed"),
    ("NO_LICENSE", "Legal", "Moderate Risk", "OSS-RISK-7", "The repository has no license file"),
    ("COMPLEX_LICENSE", "Legal", "Moderate Risk", "OSS-RISK-7", "The license terms need a careful review"),
    ("LICENSE_NOT_OSS", "Legal", "Moderate Risk", "OSS-RISK-7", "The license may not be an open source license"),
    ("LICENSE_LESS_PERMISSIVE", "Legal", "Caution Needed", "OSS-RISK-7", "The license may restrict use"),
    ("LICENSE_MODIFIED", "Legal", "Caution Needed", None, "A license file differs from its closest known text"),
    ("NO_SOURCE_INSECURE_CONNECTION", "Any", "Unknown", "OSS-RISK-9", "The repository link uses plain http"),
    ("NO_SOURCE_LOCALHOST_URL", "Any", "Unknown", "OSS-RISK-9", "The repository link points at the local machine"),
    ("NO_SOURCE_INVALID_URL", "Any", "Unknown", "OSS-RISK-9", "The repository link is not a valid address"),
    ("FEW_MAX_MONTHLY_AUTHORS", "Health", "Moderate Risk", None, "Fewer than three authors were active in any month"),
    ("ONE_AUTHOR_THIS_YEAR", "Health", "Caution Needed", None, "A single author committed in the last year"),
    ("LAST_COMMIT_OVER_5_YEARS", "Maturity", "Legacy", "OSS-RISK-4", "The latest commit is more than five years old"),
    ("NO_PROJECT_NAME", "Health", "Caution Needed", "OSS-RISK-3", "The repository declares no package of this ecosystem"),
    ("PROJECT_NOT_PUBLISHED", "Health", "Caution Needed", "OSS-RISK-3", "A package declared in the repository is not published"),
    ("PACKAGE_NAME_MISMATCH", "Health", "High Risk", "OSS-RISK-3", "The repository declares other package names than the published one"),
    ("NO_COMMITS", "Any", "Placeholder", "OSS-RISK-9", "The repository has no human commits"),
    ("FIRST_COMMIT_THIS_YEAR", "Maturity", "Experimental", "OSS-RISK-8", "The first commit is less than a year old"),
    ("LAST_COMMIT_OVER_A_YEAR", "Maturity", "Stale", "OSS-RISK-4", "The latest commit is more than a year old"),
    ("PACKAGE_SKEW_NOT_UPDATED", "Health", "Moderate Risk", "OSS-RISK-9", "The release lags the repository by more than a year"),
    ("PACKAGE_SKEW_NOT_RELEASED", "Health", "Moderate Risk", "OSS-RISK-9", "The release is more than a year newer than the last commit"),
    ("PACKAGE_LICENSE_MISMATCH", "Legal", "Moderate Risk", "OSS-RISK-7", "The declared license matches no license in the repository"),
    ("PACKAGE_NO_LICENSE", "Legal", "Moderate Risk", "OSS-RISK-7", "The package declares no license"),
    ("NO_SOURCE_URL", "Any", "Unknown", "OSS-RISK-9", "The package names no repository"),
    ("VULNERABILITIES_CHECK_FAILED", "Security", "Unknown", None, "The advisory check failed"),
    ("VULNERABILITIES_LONG_TIME_TO_FIX", "Security", "Caution Needed", None, "Advisories typically take more than 600 days to fix"),
    ("VULNERABILITIES_RECENT", "Security", "Caution Needed", None, "Several advisories were published in the last 600 days"),
    ("VULNERABILITIES_SEVERE", "Security", "Caution Needed", None, "A high or critical advisory was published in the last 600 days"),
    ("HEALTHY", "Any", "Healthy", None, "No concerns"),
    ("PENDING", "Any", "Pending", None, "The analysis has not finished"),
    ("ERROR", "Any", "Error", None, "The analysis failed"),
    ("NOT_OPEN_SOURCE", "Any", "Not Open Source", None, "The package is not open source"),
    ("LICENSE_UNKNOWN", "Legal", "Unknown", None, "A license file could not be identified"),
    ("LICENSE_ADDITIONAL_TEXT", "Legal", "Caution Needed", None, "A license file carries text beyond the license"),
    ("LICENSE_NOT_IN_SPDX", "Legal", "Moderate Risk", None, "A license is not on the SPDX list"),
    ("LICENSE_NOT_OSI_APPROVED", "Legal", "Caution Needed", None, "A license is not OSI approved"),
    ("LICENSE_RESTRICTION_DERIVATIVE_WORK_COPYLEFT", "Legal", "Caution Needed", None, "Derivative works carry copyleft conditions"),
    ("LICENSE_RESTRICTION_NETWORK_COPYLEFT", "Legal", "Caution Needed", None, "Network use triggers copyleft"),
    ("LICENSE_RESTRICTION_PATENT_GRANT", "Legal", "Caution Needed", None, "The license has a patent clause"),
    ("LICENSE_RESTRICTION_COMMERCIAL", "Legal", "Caution Needed", None, "The license restricts commercial use"),
    ("LICENSE_RESTRICTION_USER_DATA_ACCESS", "Legal", "Caution Needed", None, "The license requires access to user data"),
    ("LICENSE_RESTRICTION_CRYPTOGRAPHIC_AUTONOMY", "Legal", "Caution Needed", None, "The license has a cryptographic autonomy clause"),
    ("LICENSE_RESTRICTION_WEAK_COPYLEFT", "Legal", "Caution Needed", None, "The license is weak copyleft"),
    ("PACKAGE_LICENSE_NOT_SPDX_ID", "Legal", "Caution Needed", "OSS-RISK-7", "The declared license is not an SPDX id"),
    ("NO_SOURCE_PRIVATE_REPO", "Any", "Unknown", None, "The repository is private"),
]

# Verdict dimensions: output name, note group, floor category.
DIMENSIONS = [
    ("maturity", "Maturity", "Mature"),
    ("health_risk", "Health", "Healthy"),
    ("legal", "Legal", "Healthy"),
    ("security", "Security", "Healthy"),
]


def validate(notes=NOTES) -> None:
    for code, group, category, _, _ in notes:
        if group not in GROUPS:
            raise ValueError(f"note {code}: unknown group {group!r}")
        if category not in CATEGORIES:
            raise ValueError(f"note {code}: unknown category {category!r}")


validate()


def note_catalog(spark: SparkSession) -> DataFrame:
    """code, group, category, category_rank, oss_risk, description."""
    rows = [(c, g, cat, CATEGORIES.index(cat), risk, d) for c, g, cat, risk, d in NOTES]
    return spark.createDataFrame(
        rows, "code string, group string, category string, category_rank int, "
              "oss_risk string, description string")


def category_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(CATEGORIES)), "category_rank int, category string")


def note_info(code: Column) -> Column:
    """struct(group, rank) of a note code from a constant map; null if unknown."""
    items = []
    for c, g, cat, _, _ in NOTES:
        items += [F.lit(c), F.struct(F.lit(g).alias("group"),
                                     F.lit(CATEGORIES.index(cat)).alias("rank"))]
    return F.element_at(F.create_map(*items), code)


def category_name(rank: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in CATEGORIES]), rank.cast("int"))


def category_rank(category: Column) -> Column:
    """Position of a category in rank order; null if unknown."""
    return F.nullif(F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), category), F.lit(0)) - 1
