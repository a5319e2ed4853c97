"""Streaming jobs equal their batch counterparts, across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.operators import freshness as FR
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import jobs


ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
               "boolean": pa.bool_(), "timestamp": pa.timestamp("us", tz="UTC")}


def _land(spark, folder, table, part, rows):
    """Land one Parquet file named ``<table>-<part>.parquet`` in ``folder``."""
    fields = SCHEMAS[table].fields
    columns = {f.name: pa.array([r[i] for r in rows], ARROW_TYPES[f.dataType.simpleString()])
               for i, f in enumerate(fields)}
    pq.write_table(pa.table(columns), os.path.join(folder, f"{table}-{part}.parquet"))


def test_recent_packages_stream_survives_restart_and_late_rows(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    t = datetime(2026, 12, 10)
    first = [(t, "pypi", "alpha", "ok"), (t + timedelta(hours=1), "pypi", "alpha", "ok"),
             (t, "npm", "beta", "not_found"), (t, "npm", "beta", None)]
    second = [(t - timedelta(days=3), "pypi", "alpha", "ok"),     # late row
              (t + timedelta(hours=2), "npm", "beta", "ok"),
              (t + timedelta(hours=2), "npm", "beta", "ok")]      # repeated row
    _land(spark, folder, "lookups", 1, first)
    jobs.run_recent_packages_stream(spark, folder, work, "lookups-*", max_files_per_trigger=1)
    _land(spark, folder, "lookups", 2, second)
    out = jobs.run_recent_packages_stream(spark, folder, work, "lookups-*", max_files_per_trigger=1)
    got = {(r.ecosystem, r.package_name): (r.last_ts, r.n_ok) for r in out.collect()}
    assert got == {("pypi", "alpha"): (t + timedelta(hours=1), 3),
                   ("npm", "beta"): (t + timedelta(hours=2), 2)}


def test_registry_upsert_stream_equals_batch_merge(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    t = datetime(2026, 12, 1)
    first = [("pypi", "a", 200, '{"v": 2}', t + timedelta(days=2)),
             ("pypi", "b", 404, "missing", t)]
    second = [("pypi", "a", 200, '{"v": 1}', t),                    # older fetch, arrives later
              ("pypi", "a", 503, "unavailable", t + timedelta(days=5)),
              ("pypi", "b", 200, '{"v": 3}', t + timedelta(days=1))]
    _land(spark, folder, "registry_raw", 1, first)
    jobs.run_registry_upsert_stream(spark, folder, work, "registry_raw-*")
    _land(spark, folder, "registry_raw", 2, second)
    streamed = jobs.run_registry_upsert_stream(spark, folder, work, "registry_raw-*")
    batch = FR.stored_fetches(spark.createDataFrame(first + second, SCHEMAS["registry_raw"]))
    cols = ["ecosystem", "name", "http_status", "fetched_at", "body"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert {r.name: r.body for r in streamed.collect()} == {"a": '{"v": 2}', "b": '{"v": 3}'}


def test_score_request_stream_equals_batch_across_restart(spark, data_dir):
    from riskloom.plans.scoring import score_request_batch
    tables = os.path.join(data_dir, "sf0.001")
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    requests = pq.read_table(os.path.join(tables, "requests.parquet"))
    half = requests.num_rows // 2
    pq.write_table(requests.slice(0, half), os.path.join(folder, "requests-1.parquet"))
    jobs.run_score_request_stream(spark, folder, tables, work, file_glob="requests-*")
    pq.write_table(requests.slice(half), os.path.join(folder, "requests-2.parquet"))
    streamed = jobs.run_score_request_stream(spark, folder, tables, work, file_glob="requests-*")
    batch = score_request_batch(spark, tables)
    cols = batch.columns
    assert streamed.count() == requests.num_rows
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)
