"""Changes between two scoring runs: equal to two separate runs over what each could see."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from riskloom.plans import changes, scoring
from riskloom.sources.catalog import CATEGORIES
from riskloom.sources.tables import read_table

FOUR = ["maturity", "health_risk", "legal", "security"]


def run_at(spark, folder, target, time):
    """Verdicts of a whole run over the rows known at ``time``."""
    for table, column in [("registry_raw", "fetched_at"), ("advisories_raw", "fetched_at"), ("clone_log", "fetched_at"), ("commits", "authored_at")]:
        read_table(spark, folder, table).where(F.col(column) <= F.lit(time).cast("timestamp")).write.parquet(f"{target}/{table}.parquet")
    for table in ("repo_files", "license_templates"):
        shutil.copy(f"{folder}/{table}.parquet", f"{target}/{table}.parquet")
    return {(r.ecosystem, r.name): r for r in scoring.verdicts(spark, str(target), time).collect()}


def test_changes_equal_two_separate_runs(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    old = run_at(spark, folder, tmp_path / "old", "2026-12-12 06:00:00")
    new = run_at(spark, folder, tmp_path / "new", "2026-12-27 06:00:00")
    want = {}
    for package, now in new.items():
        before = old.get(package)
        for n in FOUR:
            gained = set(filter(None, now[f"{n}_notes"].split(",")))
            lost = set(filter(None, before[f"{n}_notes"].split(","))) if before else set()
            if before is None or before[n] != now[n] or gained != lost:
                worse = CATEGORIES.index(now[n]) > CATEGORIES.index(before[n]) if before else None
                want[(*package, n)] = (before and before[n], now[n], ",".join(sorted(gained - lost)), ",".join(sorted(lost - gained)), worse)
    got = changes.verdict_changes(spark, folder, "2026-12-27 06:00:00", days=15).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    assert {value[-1] for value in want.values()} == {None, False}


def test_nothing_changes_in_no_time(spark, data_dir):
    assert changes.verdict_changes(spark, f"{data_dir}/sf0.001", days=0).count() == 0


def test_compared_verdicts(spark):
    columns = "ecosystem string, name string, " + ", ".join(f"{n} string" for n in FOUR) + ", " + ", ".join(f"{n}_notes string" for n in FOUR)
    old = spark.createDataFrame([("npm", "a", "Mature", "Healthy", "Unknown", "Healthy", "", "X", "L", "")], columns)
    new = spark.createDataFrame([("npm", "a", "Stale", "Healthy", "Healthy", "Healthy", "S", "Y,Z", "", ""),
                                 ("npm", "b", "Mature", "Healthy", "Healthy", "Healthy", "", "", "K", "")], columns)
    assert {tuple(r)[1:] for r in changes.compare_verdicts(old, new).collect()} == {
        ("a", "maturity", "Mature", "Stale", "S", "", True), ("a", "health_risk", "Healthy", "Healthy", "Y,Z", "X", False),
        ("a", "legal", "Unknown", "Healthy", "", "L", False), ("b", "maturity", None, "Mature", "", "", None),
        ("b", "health_risk", None, "Healthy", "", "", None), ("b", "legal", None, "Healthy", "K", "", None),
        ("b", "security", None, "Healthy", "", "", None)}
