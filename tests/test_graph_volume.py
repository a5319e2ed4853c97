"""What walks through a dependency graph store and send, by the tables that they write on the way."""

from __future__ import annotations

import pytest

from riskloom.operators import graph as G
from riskloom.plans import graphs

# A chain of five packages, two of them in a circle, and many that only depend on its last one.
CHAIN = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 4)]
USERS = [(i, 1) for i in range(100, 400)]


@pytest.fixture
def written(monkeypatch):
    """(label, table) of all that graph jobs write."""
    tables = []

    def write(df, label, real=G.materialize):
        tables.append((label, df))
        return real(df, label)

    monkeypatch.setattr(G, "materialize", write)
    return tables


def rows_in_rounds(written):
    return sum(df.count() for label, df in written if "round" in label)


def test_findings_are_not_passed_round_by_round_to_packages_without_dependents(spark, written):
    carried = spark.createDataFrame([(5, "old"), (3, "old"), (200, "old")], "node long, label string")
    got = G.nearest_carriers(carried, spark.createDataFrame(CHAIN + USERS, "node long, next long"))
    near = {r.node: (r.carrier, r.dist) for r in got.collect()}
    assert near == {1: (3, 2), 2: (3, 1), 3: (5, 2), 4: (5, 1), **{i: (3, 3) for i, _ in USERS}}
    assert rows_in_rounds(written) < 20


def test_packages_without_dependents_are_reached_in_the_last_step(spark, written):
    edges = [("npm", str(a), "npm", str(b)) for a, b in CHAIN + USERS]
    got = G.reachability(spark.createDataFrame(edges, "src_eco string, src string, dst_eco string, dst string"))
    found = {(r.src, r.dst): r.dist for r in got.collect()}
    assert {k: d for k, d in found.items() if k[0] == "399"} == {("399", str(i)): i for i in range(1, 6)}
    assert len(found) == 5 * len(USERS) + 4 + 3 + 2 + 2 + 2
    assert rows_in_rounds(written) < 20


def test_cycle_rounds_broadcast_nothing(spark, written):
    edges = spark.createDataFrame(CHAIN + USERS, "node long, next long")
    assert {tuple(r) for r in G.cycle_groups(edges).collect()} == {(4, 4), (5, 4)}
    assert written and not [label for label, df in written if "Broadcast" in df._jdf.queryExecution().executedPlan().toString()]


@pytest.mark.parametrize("report, operator", [("dependency_security_exposure", "reachability"), ("critical_repositories", "spread")])
def test_reports_walk_through_numbers(spark, data_dir, monkeypatch, report, operator):
    walked = []

    def walk(*tables, real=getattr(G, operator)):
        walked.extend(tables)
        return real(*tables)

    monkeypatch.setattr(G, operator, walk)
    assert getattr(graphs, report)(spark, f"{data_dir}/sf0.001").columns
    assert walked and {kind for table in walked for _, kind in table.dtypes} == {"bigint"}
