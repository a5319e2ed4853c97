"""The watch on looked-up packages: scoring times against a plain model, late lookups and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskloom.plans.moments import landed_history
from riskloom.sources.tables import Inputs
from riskloom.streaming import watch

START = datetime(2026, 12, 1, tzinfo=timezone.utc)


def chain(times, ttl_days):
    """Scoring times by the rule: the first lookup, then each that finds the last score expired."""
    found = []
    for time in sorted(set(times)):
        if not found or (time - found[-1]).days > ttl_days:
            found.append(time)
    return found


@pytest.mark.parametrize("ttl_days", [0, 1])
def test_late_lookups_move_later_scorings(spark, tmp_path, ttl_days):
    random.seed(ttl_days)
    # Made-up lookups: hours apart, so that many fall exactly on an expiry; b comes mostly late.
    lookups = [(name, START + timedelta(hours=12 * random.randrange(14))) for name in "aabbb" for _ in range(6)]
    random.shuffle(lookups)
    seen, scores = f"{tmp_path}/lookups", f"{tmp_path}/scorings"
    for batch_id, at in enumerate((0, 10, 20)):
        rows = spark.createDataFrame([("npm", *row) for row in lookups[at:at + 10]], watch.LOOKUPS)
        watch.append_changes(rows, seen, batch_id)
        standing = watch.standing_scorings(watch.read_log(spark, scores, watch.SCORINGS, batch_id))
        times = watch.scoring_times(watch.first_due(rows, standing, ttl_days),
                                    watch.read_log(spark, seen, watch.LOOKUPS, batch_id + 1), ttl_days)
        watch.append_changes(times.withColumns({name: F.lit("x") for name in watch.VERDICTS}), scores, batch_id)
        got = watch.standing_scorings(watch.read_log(spark, scores, watch.SCORINGS)).select("name", F.unix_seconds("at")).collect()
        want = [(name, int(time.timestamp())) for name in "ab"
                for time in chain([t for n, t in lookups[:at + 10] if n == name], ttl_days)]
        assert sorted(map(tuple, got)) == sorted(want)


def test_only_changed_verdicts_are_reported(spark):
    rows = [("a", 1, "Mature", "Healthy"), ("a", 3, "Mature", "Healthy"), ("a", 5, "Stale", "Risky"), ("b", 2, "Mature", "Healthy")]
    scorings = spark.createDataFrame([("npm", n, START + timedelta(days=d), m, h, "Healthy", "Healthy") for n, d, m, h in rows],
                                     "ecosystem string, name string, at timestamp, " + ", ".join(f"{v} string" for v in watch.VERDICTS))
    got = watch.changed_verdicts(scorings).select("name", F.day("scored_at"), "changed").collect()
    assert {tuple(row) for row in got} == {("a", 2, ""), ("a", 6, "maturity,health_risk"), ("b", 3, "")}


def test_a_restart_gives_the_rows_of_one_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    lookups, history = Inputs(spark, root).lookups, landed_history(Inputs(spark, root))
    # The later half lands first.
    late = F.col("ts") < F.lit("2026-12-16").cast("timestamp")
    landed = str(tmp_path / "landed")
    lookups.where(~late).coalesce(1).write.parquet(landed)
    watch.run_verdict_watch_stream(spark, landed, history, str(tmp_path / "work"), file_glob="*.parquet")
    lookups.where(late).coalesce(1).write.mode("append").parquet(landed)
    resumed = watch.run_verdict_watch_stream(spark, landed, history, str(tmp_path / "work"), file_glob="*.parquet").collect()
    whole = watch.run_verdict_watch_stream(spark, landed, history, str(tmp_path / "other"), file_glob="*.parquet").collect()
    assert set(resumed) == set(whole) and len(resumed) == len(whole)
    # Each package that a registry had when it was looked up has a first scoring.
    scored = (lookups.withColumnRenamed("package_name", "name").join(history.packages, ["ecosystem", "name"])
              .where("ts >= fetched_at").select("ecosystem", "name").distinct().count())
    assert sum(not row.changed for row in whole) == scored > 0 and any(row.changed for row in whole)
