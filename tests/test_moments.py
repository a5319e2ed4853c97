"""Verdicts at single moments: equal to whole runs at those times."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from riskloom.operators import activity as A
from riskloom.plans import changes, moments
from riskloom.sources.tables import Inputs

TIMES = ["2026-12-12 06:00:00", "2026-12-27 06:00:00"]


def test_verdicts_equal_whole_runs(spark, data_dir):
    inp = Inputs(spark, f"{data_dir}/sf0.001")
    times = [F.lit(time).cast("timestamp") for time in TIMES]
    want = {(i, *row) for i, run in enumerate(changes.verdicts_at(inp, times)) for row in run.collect()}
    names = inp.registry_raw.select("ecosystem", "name").distinct()
    asked = names.withColumn("at", F.explode(F.array(*times)))
    got = moments.verdicts_at_moments(moments.landed_history(inp), asked)
    order = F.when(F.col("at") == times[0], 0).otherwise(1)
    rows = got.select(order, *[c for c in got.columns if c != "at"]).collect()
    assert len(rows) == len(want) > 60 and {tuple(row) for row in rows} == want


def test_facts_equal_those_of_the_commits_until_then(spark):
    start = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    # Addresses are made up for the test; the last one is an automation account.
    people = ["a@x.example", "b@x.example", "c@x.example", "robot@users.github.com"]
    commits = [("r" if i % 5 else "s", str(i), people[i * i % 4 if i % 3 else i % 4], start + timedelta(hours=i * i * 7 % 14000)) for i in range(60)]
    commits += [("bots", "x", people[3], start), ("r", "y", people[2], start + timedelta(days=365)), ("one", "z", people[0], start)]
    table = spark.createDataFrame(commits, "source_url string, sha string, email string, authored_at timestamp")
    times = [start + timedelta(days=d, microseconds=m) for d, m in ((-1, 0), (0, 0), (30, 0), (200, 0), (365, -1), (365, 0), (500, 0), (900, 0))]
    asked = spark.createDataFrame([(r, t) for r in ("r", "s", "bots", "one", "none") for t in times], "source_url string, at timestamp")
    columns = ["source_url", "first_commit", "latest_commit", "recent_authors", "peak"]
    got = A.facts_at(A.commit_events(table), asked).select("at", *columns).collect()
    want = set()
    for time in times:
        at = F.lit(time)
        facts = A.repository_facts(table.where(F.col("authored_at") <= at), at)
        want |= {tuple(row) for row in facts.select(at, *columns).collect()}
    assert {tuple(row) for row in got} == want and len(got) == len(want)
