"""Repository links, requirement lines and registry documents."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions.times import parse_utc
from riskloom.functions.urls import canonical_source_url
from riskloom.operators import packages as P
from riskloom.sources.registry import is_json_object, package_documents, registry_rejects
from riskloom.sources.tables import SCHEMAS

LINKS = [
    ("git@github.com:acme/tool", "https://github.com/acme/tool"),
    ("git@github.com:acme/tool.git", "https://github.com/acme/tool"),
    ("https://github.com/acme/tool", "https://github.com/acme/tool"),
    ("https://github.com/acme/tool.git", "https://github.com/acme/tool"),
    ("https://github.com/acme/tool/", "https://github.com/acme/tool"),
    ("https://github.com/acme", None),
    ("https://github.com/acme/tool/docs", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("host", ["github.com", "gitlab.com", "bitbucket.org"])
def test_canonical_links(spark, host):
    rows = [(a.replace("github.com", host) if a else a, b.replace("github.com", host) if b else b)
            for a, b in LINKS]
    df = spark.createDataFrame(rows, "raw string, want string")
    got = df.select("want", canonical_source_url(F.col("raw")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


REQUIREMENTS = [
    ("alpha-lib", ("alpha-lib", "", "", None, None)),
    ("a-b_c.d~=2.1", ("a-b_c.d", "~=2.1", "", None, None)),
    ("beta>=1,<3,!=2", ("beta", ">=1,<3,!=2", "", None, None)),
    ('gamma>=4; python_version < "3.9"', ("gamma", ">=4", "", 'python_version < "3.9"', None)),
    ('delta[fast]; extra == "dev"', ("delta", "", "fast", 'extra == "dev"', "dev")),
    (" eps [ a , b,] (>=1.0, <2) ;os_name=='nt' and extra=='x y'; z",
     ("eps", ">=1.0,<2)", "a,b", "os_name=='nt' and extra=='x y'; z", "x y")),
    ("zeta @ https://example.com/zeta>=1.zip", ("zeta", "", "", None, None)),
    ("eta[open>=1", ("eta", ">=1", "", None, None)),
    ("_theta;", ("_theta", "", "", "", None)),
]


def test_requirement_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in REQUIREMENTS], "line string")
    parts = P.parse_requirement(F.col("line"))
    got = df.select(*[parts[k].alias(k) for k in
                      ["valid", "dep_name", "specifiers", "extras", "environment_marker",
                       "extra_marker"]]).collect()
    for row, (_, want) in zip(got, REQUIREMENTS):
        assert row.valid
        assert tuple(row)[1:] == want


def test_invalid_requirement_is_not_valid(spark):
    df = spark.createDataFrame([("9lives",)], "line string")
    assert df.select(P.parse_requirement(F.col("line"))["valid"]).first()[0] is False


def test_only_whole_objects_are_documents(spark):
    bodies = {'{"a": 1}': True, ' {"a": {"b": [1]}}\n': True, "{}": True, "{'a': 1}": False, '{"a": 1} more': False,
              '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, "[1]": False, "[{}]": False, "3": False, "": False,
              None: False, '{"a": ': False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(is_json_object(F.col("body"))).collect()] == list(bodies.values())


def test_times_need_a_date(spark):
    df = spark.createDataFrame([("12:30",), ("T12:30:00",), ("2026-02-03",), (" 2026-02-03T04:05:06Z ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_utc(F.col("t"))).collect()] == [
        None, None, datetime(2026, 2, 3), datetime(2026, 2, 3, 4, 5, 6), None, None]


def test_latest_usable_fetch_wins_and_bad_rows_are_quarantined(spark):
    t0, t1 = datetime(2026, 12, 1), datetime(2026, 12, 2)
    doc = {"info": {"version": "1.0", "license": "MIT", "classifiers": [], "requires_dist": None,
                    "project_urls": {"Source": "https://github.com/acme/tool"}},
           "releases": {"1.0": [{"upload_time": "2026-01-02T03:04:05"}]}}
    rows = [
        ("pypi", "tool", 200, json.dumps(doc), t0),
        ("pypi", "tool", 503, "Service Unavailable", t1),   # a later failed fetch
        ("pypi", "gone", 404, "Not Found", t0),
        ("cran", "other", 200, "{}", t0),
        ("pypi", "", 200, "{}", t0),
        ("pypi", "cut", 200, '{"info": {"version"', t0),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["registry_raw"])
    pk = {(r.name): r for r in P.all_packages(package_documents(raw)).collect()}
    assert set(pk) == {"tool", "gone"}
    assert pk["tool"].status == "ok" and pk["tool"].version == "1.0"
    assert pk["tool"].source_url == "https://github.com/acme/tool"
    assert pk["tool"].release_date == datetime(2026, 1, 2, 3, 4, 5)
    assert pk["gone"].status == "not_found"
    reasons = sorted(r.reason for r in registry_rejects(raw).collect())
    assert reasons == ["fetch_failed", "malformed_body", "missing_name", "unsupported_ecosystem"]
