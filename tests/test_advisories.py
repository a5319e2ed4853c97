"""Advisory parsing, de-duplication, CVSS rating and the security rule."""

from __future__ import annotations

import json
from datetime import datetime

from riskloom.plans.scoring import advisory_tables
from riskloom.sources.tables import SCHEMAS

AS_OF = datetime(2027, 1, 1)
FETCHED = datetime(2026, 12, 20)


def raw_table(spark, packages: dict[str, list[dict]], extra_rows=()):
    rows = [("pypi", name, 200, json.dumps({"vulns": vulns}), FETCHED)
            for name, vulns in packages.items()]
    rows += list(extra_rows)
    return spark.createDataFrame(rows, SCHEMAS["advisories_raw"])


def vuln(ident, aliases=(), published="2026-06-01T00:00:00Z", modified="2026-06-11T00:00:00Z",
         severity=()):
    return {"id": ident, "aliases": list(aliases), "published": published, "modified": modified,
            "severity": [{"type": t, "score": s} for t, s in severity]}


def kept_ids(tables, package):
    return sorted(r.advisory_id for r in tables.kept.where(f"package = '{package}'").collect())


def test_alias_chains_drop_every_later_holder(spark):
    raw = raw_table(spark, {
        "chain": [vuln("A"), vuln("B", ["A"]), vuln("C", ["B"])],
        "fork": [vuln("A"), vuln("C"), vuln("B", ["A", "C"])],
    })
    t = advisory_tables(raw, AS_OF)
    assert kept_ids(t, "chain") == ["A"]
    assert kept_ids(t, "fork") == ["A", "C"]


def test_cvss_base_scores(spark):
    v31 = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
    v2 = "AV:N/AC:L/Au:N/C:P/I:P/A:P"
    raw = raw_table(spark, {
        "v3": [vuln("X", severity=[("CVSS_V2", v2), ("CVSS_V3", v31)])],
        "v2": [vuln("Y", severity=[("CVSS_V2", v2)])],
        "none": [vuln("Z")],
    })
    rated = {r.package: (r.vector_type, r.base_score, r.severity)
             for r in advisory_tables(raw, AS_OF).rated.collect()}
    assert rated["v3"] == ("CVSS_V3", 9.8, "CRITICAL")
    assert rated["v2"] == ("CVSS_V2", 7.5, "HIGH")
    assert rated["none"][1] is None


def _days(n):
    # Published long ago (not recent), fixed n days later.
    return vuln(f"D{n}", published="2020-01-01T00:00:00Z",
                modified=(datetime(2020, 1, 1) + __import__("datetime").timedelta(days=n))
                .strftime("%Y-%m-%dT%H:%M:%SZ"))


def test_median_days_to_fix_is_floored(spark):
    raw = raw_table(spark, {"quick": [_days(600), _days(601)], "slow": [_days(600), _days(602)]})
    t = advisory_tables(raw, AS_OF)
    stats = {r.package: r.median_days_to_fix for r in t.stats.collect()}
    notes = {r.package: r.notes for r in t.security.collect()}
    assert stats == {"quick": 600, "slow": 601}
    assert notes == {"quick": "", "slow": "VULNERABILITIES_LONG_TIME_TO_FIX"}


def test_recent_and_severe_thresholds(spark):
    recent = "2026-10-01T00:00:00Z"
    high = [("CVSS_V3", "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H")]
    raw = raw_table(spark, {
        "two": [vuln(f"T{i}", published=recent, modified=recent) for i in range(2)],
        "three": [vuln(f"H{i}", published=recent, modified=recent) for i in range(3)],
        "severe": [vuln("S", published=recent, modified=recent, severity=high)],
    })
    notes = {r.package: r.notes for r in advisory_tables(raw, AS_OF).security.collect()}
    assert notes == {"two": "", "three": "VULNERABILITIES_RECENT", "severe": "VULNERABILITIES_SEVERE"}


def test_failed_checks_are_reported_not_scored(spark):
    extra = [("pypi", "broken", 500, "upstream error", FETCHED),
             ("pypi", "truncated", 200, '{"vulns": [', FETCHED),
             ("conda", "pkg", 200, "{}", FETCHED)]
    raw = raw_table(spark, {"fine": [vuln("F")]}, extra)
    t = advisory_tables(raw, AS_OF)
    failures = {(r.ecosystem, r.package): r.reason for r in t.failures.collect()}
    assert failures == {("pypi", "broken"): "fetch_failed",
                        ("pypi", "truncated"): "malformed_body",
                        ("conda", "pkg"): "unsupported_ecosystem"}
    assert {r.package for r in t.rows.collect()} == {"fine"}
