"""Similar names, inherited findings, cycles and what rests on a repository, against plain models."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from riskloom.operators import graph as G
from riskloom.operators import names as N


def reached(edges, start):
    """Fewest edges from any start node to each node they lead to; start nodes have 0."""
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    found, ring, steps = dict.fromkeys(start, 0), set(start), 0
    while ring:
        steps += 1
        ring = {b for a in ring for b in after[a]} - found.keys()
        found |= dict.fromkeys(ring, steps)
    return found


def one_slip(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_slips_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    keys = sorted({"".join(rng.choices("abé😀-", weights=[5, 5, 1, 1, 1], k=rng.randint(1, 6))) for _ in range(350)})
    rows = spark.createDataFrame([(eco, k) for eco in ("npm", "conda") for k in keys if eco == "npm" or len(k) < 4], "ecosystem string, key string")
    got = {tuple(r) for r in N.slips(rows).collect()}
    binary = [tuple(sorted(pair, key=str.encode)) for pair in combinations(keys, 2) if one_slip(*pair)]
    assert got == {("npm", *p) for p in binary} | {("conda", *p) for p in binary if max(map(len, p)) < 4}


def test_slips_plan_no_pairing_of_all_names(spark):
    plan = N.slips(spark.createDataFrame([("npm", "a")], "ecosystem string, key string"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_similar_names_of_packages(spark):
    packages = spark.createDataFrame([
        ("pypi", "Lodash_X", "u"), ("pypi", "lodash-x", "u"), ("pypi", "lodahs.x", "u"), ("pypi", "other", ""), ("pypi", "otherr", ""),
        ("npm", "Lodash_X", None), ("npm", "lodash-x", None), ("npm", "lodash-y", None)], "ecosystem string, name string, source_url string")
    graph = spark.createDataFrame([("pypi", "other", "pypi", "lodash-x"), ("pypi", "otherr", "pypi", "lodash-x"),
                                   ("pypi", "lodash-x", "pypi", "lodash-x"), ("npm", "lodash-x", "npm", "lodash-y")],
                                  "src_eco string, src string, dst_eco string, dst string")
    assert {tuple(r) for r in N.similar_names(packages, graph).collect()} == {
        ("pypi", "Lodash_X", "lodahs.x", 0, 0, True), ("pypi", "lodahs.x", "lodash-x", 0, 2, True),
        ("pypi", "other", "otherr", 0, 0, False), ("npm", "lodash-x", "lodash-y", 0, 1, False)}


def random_edges(rng, nodes, n):
    return {(rng.choice(nodes), rng.choice(nodes)) for _ in range(n)}


def test_nearest_carriers_match_breadth_first_search(spark):
    rng = random.Random(5)
    nodes = [f"p{i:02d}" for i in range(40)]
    edges = random_edges(rng, nodes, 55) | {(f"p{i:02d}", f"p{i + 1:02d}") for i in range(12)} | {("p12", "p00"), ("p30", "p30")}
    carried = {(node, label) for node in nodes for label, share in (("rare", .1), ("common", .6)) if rng.random() < share}
    want = {}
    for node in nodes:
        distances = reached(edges, [node])
        for label in ("rare", "common"):
            near = min(((d, other) for other, d in distances.items() if other != node and (other, label) in carried), default=None)
            if near:
                want[node, label] = near
    got = G.nearest_carriers(spark.createDataFrame(sorted(carried), "node string, label string"),
                             spark.createDataFrame(sorted(edges), "node string, next string"))
    assert {(r.node, r.label): (r.dist, r.carrier) for r in got.collect()} == want


def test_cycle_groups_match_mutual_reach(spark):
    for seed, n in ((1, 40), (2, 60), (3, 0)):
        rng = random.Random(seed)
        nodes = [f"n{i:02d}" for i in range(45)]
        edges = random_edges(rng, nodes, n) | {("n07", "n07"), ("n01", "n02")}
        after = {node: set(reached(edges, [node])) for node in nodes}
        want = {}
        for node in nodes:
            group = [other for other in after[node] if node in after[other]]
            if len(group) > 1:
                want[node] = min(group)
        got = G.cycle_groups(spark.createDataFrame(sorted(edges), "node string, next string")).collect()
        assert {r.node: r.component for r in got} == want and len(got) == len(want)
