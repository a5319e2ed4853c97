"""Commit facts and the maturity and health rules on small literal tables,
on both sides of every threshold."""

from __future__ import annotations

from datetime import datetime, timedelta

from riskloom.operators import activity as A
from riskloom.operators import rules
from riskloom.sources.tables import SCHEMAS

AS_OF = datetime(2027, 1, 1)
BOT = "ci@users.github.com"


def commits(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["commits"])


def by_url(df, col):
    return {r["source_url"]: r[col] for r in df.collect()}


def test_peak_counts_an_author_once_per_day(spark):
    day0 = datetime(2020, 3, 1, 12)
    rows = []
    for repo, offsets in (("r/inside", (0, 1, 29)), ("r/outside", (0, 1, 30))):
        for i, d in enumerate(offsets):
            rows.append((repo, f"{repo}-{i}", "dev@example.org", day0 + timedelta(days=d)))
    # A second commit of the same author on the same day adds nothing.
    rows.append(("r/inside", "extra", "dev@example.org", day0 + timedelta(hours=3)))
    peak = by_url(A.peak_monthly_authors(commits(spark, rows)), "peak")
    assert peak == {"r/inside": 3, "r/outside": 2}


def test_bot_only_repository_has_no_commits(spark):
    rows = [("r/bots", "a", BOT, datetime(2026, 6, 1)), ("r/bots", "b", None, datetime(2026, 6, 2))]
    act = A.commit_activity(commits(spark, rows), AS_OF).collect()
    assert [(r.first_commit, r.latest_commit, r.recent_authors) for r in act] == [(None, None, 0)]
    facts = A.repository_facts(commits(spark, rows), AS_OF)
    assert by_url(rules.maturity_notes(facts, AS_OF), "note") == {"r/bots": "NO_COMMITS"}
    assert by_url(rules.health_notes(facts), "notes") == {"r/bots": "NO_COMMITS"}


def test_maturity_boundaries_are_strict(spark):
    old_first = datetime(2015, 1, 1)
    cases = {
        "r/exactly-a-year": AS_OF - timedelta(days=365),
        "r/a-year-and-a-second": AS_OF - timedelta(days=365, seconds=1),
        "r/five-years": AS_OF - timedelta(days=1825),
        "r/five-years-and-a-second": AS_OF - timedelta(days=1825, seconds=1),
    }
    rows = []
    for repo, latest in cases.items():
        rows.append((repo, repo + "-first", "dev@example.org", old_first))
        rows.append((repo, repo + "-latest", "dev@example.org", latest))
    rows.append(("r/new", "n1", "dev@example.org", AS_OF - timedelta(days=10)))
    facts = A.repository_facts(commits(spark, rows), AS_OF)
    assert by_url(rules.maturity_notes(facts, AS_OF), "note") == {
        "r/exactly-a-year": None,
        "r/a-year-and-a-second": "LAST_COMMIT_OVER_A_YEAR",
        "r/five-years": "LAST_COMMIT_OVER_A_YEAR",
        "r/five-years-and-a-second": "LAST_COMMIT_OVER_5_YEARS",
        "r/new": "FIRST_COMMIT_THIS_YEAR",
    }


def test_health_codes(spark):
    recent = AS_OF - timedelta(days=20)
    rows = [("r/solo", "s1", "one@example.org", recent)]
    # Three authors on one day: peak 3, three recent authors, no note.
    rows += [("r/team", f"t{i}", f"dev{i}@example.org", recent) for i in range(3)]
    # Upper-case copies are distinct authors (emails compare case-sensitively).
    rows += [("r/case", "c1", "Dev@example.org", recent), ("r/case", "c2", "dev@example.org", recent)]
    facts = A.repository_facts(commits(spark, rows), AS_OF)
    assert by_url(rules.health_notes(facts), "notes") == {
        "r/solo": "FEW_MAX_MONTHLY_AUTHORS,ONE_AUTHOR_THIS_YEAR",
        "r/team": "",
        "r/case": "FEW_MAX_MONTHLY_AUTHORS",
    }


def test_exported_duplicates_do_not_change_facts(spark):
    base = [("r/x", f"s{i}", f"a{i % 2}@example.org", datetime(2026, 5, 1 + i)) for i in range(5)]
    once = A.repository_facts(commits(spark, base), AS_OF).collect()
    twice = A.repository_facts(commits(spark, base + base[:3]).repartition(3), AS_OF).collect()
    assert once == twice
