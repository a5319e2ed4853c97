"""Incremental refresh: what is scored again, and how a stopped run goes on."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.plans import scoring, snapshots
from riskloom.sources.tables import read_table

NOW = "2027-01-01 00:00:00"
TABLES = ["registry_raw", "advisories_raw", "clone_log", "commits", "repo_files", "license_templates", "requests"]


def outcome(rows):
    return {(r.ecosystem, r.name): tuple(r)[2:-1] for r in rows}


def test_refresh_scores_what_changed_and_resumes(spark, data_dir, tmp_path, monkeypatch):
    landed = tmp_path / "landed"
    landed.mkdir()
    for table in TABLES:
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", landed)
    folder, whole, stopped = str(landed), str(tmp_path / "whole"), str(tmp_path / "stopped")
    first = snapshots.refresh_snapshots(spark, folder, NOW, store=whole).collect()
    assert first and {r.reason for r in first} == {"new"}
    full = {(r.ecosystem, r.name): tuple(r)[2:] for r in scoring.verdicts(spark, folder, NOW).collect()}
    unsteady = {r.source_url for r in read_table(spark, folder, "clone_log").groupBy("source_url").count().where("count > 1").collect()}
    sources = {(r.ecosystem, r.name): r.source_url for r in scoring.scoring_run(spark, folder, NOW).packages.collect()}
    steady = [r for r in first if sources[r.ecosystem, r.name] not in unsteady]
    assert steady and all(tuple(r)[2:10] == full[r.ecosystem, r.name] for r in steady)

    # Stopped before scoring: the documents are stored by then, and the next run still scores them.
    with monkeypatch.context() as patch:
        patch.setattr(scoring, "package_notes_table", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            snapshots.refresh_snapshots(spark, folder, NOW, store=stopped)
    assert outcome(snapshots.refresh_snapshots(spark, folder, NOW, store=stopped).collect()) == outcome(first)

    # Nothing new: every score stays. Later a package without advisories gets a response.
    monkeypatch.setattr(scoring, "repository_tables", lambda *args: 1 / 0)
    again = snapshots.refresh_snapshots(spark, folder, NOW, store=whole).collect()
    assert outcome(again) == outcome(first) and {r.reason for r in again} == {None}
    monkeypatch.undo()
    one = next(r for r in first if r.advisories_at is None and r.ecosystem in ("pypi", "npm"))
    raw = read_table(spark, folder, "advisories_raw")
    new = raw.limit(1).select(F.lit(one.ecosystem).alias("ecosystem"), F.lit(one.name).alias("name"), F.lit(200).alias("http_status"),
                              F.lit("{}").alias("body"), F.lit(NOW).cast("timestamp").alias("fetched_at"))
    raw.unionByName(new).write.parquet(f"{tmp_path}/changed/advisories_raw.parquet")
    for table in set(TABLES) - {"advisories_raw"}:
        shutil.copy(f"{folder}/{table}.parquet", tmp_path / "changed")
    later = snapshots.refresh_snapshots(spark, f"{tmp_path}/changed", NOW, store=whole).collect()
    assert Counter(r.reason for r in later if r.reason) == {"advisories": 1}
    assert [(r.ecosystem, r.name) for r in later if r.reason] == [(one.ecosystem, one.name)]
