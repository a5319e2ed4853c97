"""Legal notes and the verdict fold on literal rows."""

from __future__ import annotations

import hashlib

from riskloom.operators import licenses, provenance, verdicts
from riskloom.policy import DEFAULT_POLICY
from riskloom.sources.catalog import CATEGORIES, NOTES, note_catalog

IDENTIFIED = ("source_url string, rank int, license string, additional_text string, spdx_id string, is_osi_approved boolean, "
              "restrictions string, modified boolean")


def test_legal_codes_of_repositories(spark):
    rows = [
        ("plain", 1, "MIT", None, "MIT", True, "", False),
        ("all", 1, "X", "more", None, None, "", True),
        ("unapproved", 1, "Y", "", "Y-1", None, "", False),
        # The walk ends at the first unknown file, so the third one raises nothing.
        ("unknown", 1, "Y", "", "Y-1", False, "", False), ("unknown", 2, "Unknown", None, None, None, None, False),
        ("unknown", 3, "Z", "more", "Z", True, "", True),
        ("elsewhere", 1, "MIT", None, "MIT", True, "", False)]
    repos = spark.createDataFrame([(name,) for name in ("plain", "all", "unapproved", "unknown", "none")], "source_url string")
    got = {r.source_url: r.legal_codes for r in licenses.legal_codes(spark.createDataFrame(rows, IDENTIFIED), repos).collect()}
    assert got == {"plain": [], "all": ["LICENSE_ADDITIONAL_TEXT", "LICENSE_MODIFIED", "LICENSE_NOT_IN_SPDX"],
                   "unapproved": ["LICENSE_NOT_OSI_APPROVED"], "unknown": ["LICENSE_NOT_OSI_APPROVED", "LICENSE_UNKNOWN"],
                   "none": ["NO_LICENSE"]}


def test_verdicts_take_the_worst_note_of_their_dimension(spark):
    notes = spark.createDataFrame([
        ("npm", "quiet", []),
        ("npm", "mixed", ["FIRST_COMMIT_THIS_YEAR", "LAST_COMMIT_OVER_A_YEAR", "NO_LICENSE", "ONE_AUTHOR_THIS_YEAR", "FEW_MAX_MONTHLY_AUTHORS"]),
        ("npm", "gone", ["NO_SOURCE_REPO_NOT_FOUND", "VULNERABILITIES_RECENT"])], "ecosystem string, name string, note_codes array<string>")
    got = {r.name: tuple(r)[2:] for r in verdicts.verdicts(notes).collect()}
    assert got == {
        "quiet": ("Mature", "Healthy", "Healthy", "Healthy", "", "", "", ""),
        "mixed": ("Stale", "Moderate Risk", "Moderate Risk", "Healthy", "FIRST_COMMIT_THIS_YEAR,LAST_COMMIT_OVER_A_YEAR",
                  "FEW_MAX_MONTHLY_AUTHORS,ONE_AUTHOR_THIS_YEAR", "NO_LICENSE", ""),
        "gone": ("Unknown", "Unknown", "Unknown", "Unknown", "NO_SOURCE_REPO_NOT_FOUND", "NO_SOURCE_REPO_NOT_FOUND",
                 "NO_SOURCE_REPO_NOT_FOUND", "NO_SOURCE_REPO_NOT_FOUND,VULNERABILITIES_RECENT")}


def test_note_catalog_ranks_categories_in_order(spark):
    rows = {r.code: r for r in note_catalog(spark).collect()}
    assert len(rows) == len(NOTES)
    assert all(CATEGORIES[r.category_rank] == r.category for r in rows.values())
    assert (rows["NO_LICENSE"].group, rows["NO_LICENSE"].category) == ("Legal", "Moderate Risk")


def test_declared_licenses_against_those_of_the_repository(spark):
    limit = DEFAULT_POLICY.long_declared_license_chars
    packages = spark.createDataFrame([
        ("none", "r", None, None), ("empty", "r", "", None), ("family", "r", "MIT License", "MIT"), ("elsewhere", "s", "MIT License", "MIT"),
        ("pasted", "r", "The  whole\ntext", "Unknown"), ("short", "r", "x" * limit, "Unknown"), ("long", "r", "x" * (limit + 1), "Unknown")],
        "_pkg string, source_url string, license_text string, license_kind string")
    identified = spark.createDataFrame([
        ("r", "MIT", None), ("r", "Own", hashlib.md5(b"The whole text").hexdigest()), ("s", "Unknown", None)],
        "source_url string, kind string, fingerprint string")
    got = {r[0]: r[1] for r in provenance.license_consistency_codes(packages, identified).collect()}
    assert got == {"none": "PACKAGE_NO_LICENSE", "empty": "PACKAGE_NO_LICENSE", "family": None, "elsewhere": "PACKAGE_LICENSE_MISMATCH",
                   "pasted": None, "short": "PACKAGE_LICENSE_MISMATCH", "long": "PACKAGE_LICENSE_NOT_SPDX_ID"}
