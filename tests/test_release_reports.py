"""Release history, author concentration and nested report values on literal tables."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from riskloom.operators import activity, advisories, packages
from riskloom.plans import scoring
from riskloom.sources.registry import package_documents
from riskloom.sources.tables import SCHEMAS

FETCHED = datetime(2026, 12, 1)


def registry(spark, *documents):
    rows = [(ecosystem, name, 200, json.dumps(doc), FETCHED) for ecosystem, name, doc in documents]
    return spark.createDataFrame(rows, SCHEMAS["registry_raw"])


def test_release_history(spark):
    raw = registry(
        spark,
        ("pypi", "a", {"info": {"version": "2"}, "releases": {
            "1": [{"upload_time": "2020-01-02T00:00:00"}, {"upload_time": "2020-01-01T00:00:00"}], "2": [], "3": [{"upload_time": "x"}]}}),
        ("npm", "b", {"dist-tags": {"latest": "1.0"}, "versions": {"1.0": {}, "1.1": {}}, "time": {"1.0": "2021-05-06T07:08:09Z"}}),
        ("conda", "c/d", {"latest_version": "7", "modified_at": "2022-02-03 04:05:06", "files": [
            {"version": "7"}, {"version": "7"}, {"version": "6"}, {"version": None}]}),
        ("pypi", "none", {"info": {"version": "1"}}))
    got = {tuple(r) for r in packages.release_history(package_documents(raw)).collect()}
    assert got == {
        ("pypi", "a", "1", datetime(2020, 1, 1), False), ("pypi", "a", "2", None, True), ("pypi", "a", "3", None, False),
        ("npm", "b", "1.0", datetime(2021, 5, 6, 7, 8, 9), True), ("npm", "b", "1.1", None, False),
        ("conda", "c/d", "7", datetime(2022, 2, 3, 4, 5, 6), True), ("conda", "c/d", "6", None, False)}


def test_author_concentration(spark):
    recent, old = datetime(2026, 6, 1), datetime(2025, 1, 1)
    rows = [("r", "1", "a@x", recent), ("r", "1", "a@x", recent), ("r", "2", "a@x", recent), ("r", "3", "b@x", recent),
            ("r", "4", "b@x", old), ("r", "5", None, recent), ("old", "6", "a@x", old)]
    got = {tuple(r) for r in activity.author_concentration(
        spark.createDataFrame(rows, SCHEMAS["commits"]), "2027-01-01 00:00:00").collect()}
    assert got == {("r", 3, 2, 2, 2 / 3), ("old", 0, 0, 0, None)}


def test_dependencies_of_the_report(spark):
    raw = registry(
        spark,
        ("pypi", "a", {"info": {"version": "1", "requires_dist": ["b>=1", "9bad", "c[x]; os_name=='nt'"]}}),
        ("npm", "n", {"dist-tags": {"latest": "1"}, "versions": {"1": {"dependencies": {"m": "^1"}}}}),
        ("conda", "k/p", {"latest_version": "1", "files": [{"version": "1", "attrs": {"depends": ["q >=2", "r"]}}]}))
    got = {r.name: [(d.position, d.dep_name, d.specifiers) for d in r.dependencies]
           for r in scoring.package_dependencies(package_documents(raw)).collect()}
    assert got == {"a": [(0, "b", ">=1"), (2, "c", "")], "n": [(0, "m", "^1")], "k/p": [(0, "k/q", ">=2"), (1, "k/r", "")]}


def test_next_release_after_an_advisory(spark):
    day = lambda n: datetime(2026, 3, n)
    dated = spark.createDataFrame(
        [("pypi", "a", 0, "X1", day(2)), ("pypi", "a", 1, "X2", day(9)), ("npm", "a", 0, "X3", day(1))],
        "ecosystem string, package string, position int, advisory_id string, published_on timestamp")
    history = spark.createDataFrame(
        [("pypi", "a", "1", day(2)), ("pypi", "a", "3", day(5)), ("pypi", "a", "2", day(5)), ("pypi", "a", "4", None)],
        "ecosystem string, name string, version string, released_at timestamp")
    got = {r.advisory_id: tuple(r)[5:] for r in advisories.next_releases(dated, history).collect()}
    assert got == {"X1": ("2", day(5), 3), "X2": (None, None, None), "X3": (None, None, None)}


def test_next_release_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    moment = lambda: datetime(2026, 1, 1) + timedelta(hours=12 * rng.randint(0, 60))
    dated = [(eco, "a", i, f"{eco}{i}", moment()) for eco in ("npm", "pypi") for i in range(40)]
    releases = [("npm", "a", f"{i}", moment()) for i in range(25)]
    got = advisories.next_releases(
        spark.createDataFrame(dated, "ecosystem string, package string, position int, advisory_id string, published_on timestamp"),
        spark.createDataFrame(releases, "ecosystem string, name string, version string, released_at timestamp")).collect()
    want = {d[3]: min(((r[3], r[2]) for r in releases if r[0] == d[0] and r[3] > d[4]), default=(None, None)) for d in dated}
    assert {r.advisory_id: (r.released_at, r.next_version) for r in got} == want and len(got) == len(dated)


def test_release_cadence(spark):
    rows = [("npm", name, str(i), day and datetime(2026, 1, 1, i) + timedelta(days=day - 1))
            for name, days in {"steady": [1, 11, 21], "slower": [1, 3, 3, 5, 10, 30], "once": [4, 4], "undated": [None], "twice": [1, 4]}.items()
            for i, day in enumerate(days)]
    got = packages.release_cadence(spark.createDataFrame(rows, "ecosystem string, name string, version string, released_at timestamp"))
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("steady", 3, date(2026, 1, 21), 10, 0), ("slower", 5, date(2026, 1, 30), 3, 10), ("once", 1, date(2026, 1, 4), None, None),
        ("undated", 0, None, None, None), ("twice", 2, date(2026, 1, 4), 3, None)}


def test_author_history_matches_exact_counts(spark):
    rng = random.Random(2)
    commits = [("r", f"{i}", f"{rng.randint(0, 900)}@x", datetime(2025, 1, 1) + timedelta(days=rng.randint(0, 500))) for i in range(4000)]
    commits += [("r", "old", "o@x", datetime(2020, 2, 29)), ("s", "1", "A@x", datetime(2025, 3, 1)), ("s", "1", "A@x", datetime(2025, 3, 1)),
                ("s", "2", "b@users.noreply.github.com", datetime(2025, 3, 1)), ("s", "3", "a@x", datetime(2025, 5, 1))]
    by_month = defaultdict(list)
    for url, sha, email, at in set(commits):
        if not email.endswith("github.com"):
            by_month[url, at.year * 12 + at.month - 1].append(email)
    summaries = activity.author_summaries(spark.createDataFrame(commits, SCHEMAS["commits"]))
    for months in (1, 3):
        rows = activity.author_history(summaries, months).collect()
        assert {(r.source_url, r.month.year * 12 + r.month.month - 1): r.n_commits for r in rows} == {k: len(v) for k, v in by_month.items()}
        for r in rows:
            month = r.month.year * 12 + r.month.month - 1
            assert r.authors == pytest.approx(len(set(by_month[r.source_url, month])), rel=.05)
            span = {email for m in range(month - months + 1, month + 1) for email in by_month.get((r.source_url, m), ())}
            assert r.authors_span == pytest.approx(len(span), rel=.05)
