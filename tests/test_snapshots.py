"""Snapshot merges: idempotent, independent of how fetches are split, and a
failed fetch never replaces a stored one; dated snapshots round-trip."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import freshness as FR
from riskloom.sources import snapshots as S
from riskloom.sources.tables import SCHEMAS

T0 = datetime(2026, 12, 1)
COLS = ["ecosystem", "name", "http_status", "fetched_at", "body"]

fetch = st.tuples(st.sampled_from(["pypi", "npm"]), st.sampled_from(["a", "b", "c"]),
                  st.sampled_from([200, 404, 429, 500]), st.integers(0, 5),
                  st.sampled_from(["x", "y", "z"]))


def frame(spark, rows):
    data = [(e, n, s, b, T0 + timedelta(hours=h)) for e, n, s, h, b in rows]
    return spark.createDataFrame(data, SCHEMAS["registry_raw"])


def model(rows):
    """Latest storable fetch per key; ties by the greatest body, then the
    greatest status."""
    best = {}
    for e, n, s, h, b in rows:
        if s not in (200, 404):
            continue
        if (e, n) not in best or (h, b, s) > (best[(e, n)][1], best[(e, n)][2], best[(e, n)][0]):
            best[(e, n)] = (s, h, b)
    return sorted((e, n, s, T0 + timedelta(hours=h), b) for (e, n), (s, h, b) in best.items())


@settings(max_examples=15, deadline=None)
@given(st.lists(fetch, max_size=12), st.integers(0, 12))
def test_merge_matches_model_for_any_split(spark, rows, cut):
    old, fresh = frame(spark, rows[:cut]), frame(spark, rows[cut:])
    merged = FR.merge_snapshot(FR.stored_fetches(old), fresh)
    got = sorted(tuple(r) for r in merged.select(*COLS).collect())
    assert got == model(rows)
    again = FR.merge_snapshot(merged, fresh)
    assert sorted(tuple(r) for r in again.select(*COLS).collect()) == got


def test_dated_snapshot_round_trip_replaces_only_its_date(spark):
    root = tempfile.mkdtemp()
    first = frame(spark, [("pypi", "a", 200, 0, "x"), ("npm", "b", 404, 1, "y")])
    second = frame(spark, [("pypi", "c", 200, 2, "z")])
    S.write_snapshot(first, root, "2026-12-30")
    S.write_snapshot(second, root, "2026-12-31")
    S.write_snapshot(second, root, "2026-12-30")
    schema = SCHEMAS["registry_raw"]
    day30 = S.read_snapshot(spark, root, "2026-12-30", schema).collect()
    day31 = S.read_snapshot(spark, root, "2026-12-31", schema).collect()
    assert [r.name for r in day30] == ["c"] and [r.name for r in day31] == ["c"]
    assert S.read_snapshot(spark, root, "2026-12-30", schema).schema == schema
