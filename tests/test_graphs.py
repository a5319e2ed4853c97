"""Graph jobs against brute-force models on small random graphs."""

from __future__ import annotations

import random
from collections import deque

from riskloom.operators import graph as G


def bfs_pairs(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {}
    for s in adj:
        seen = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, d in seen.items():
            if d > 0:
                out[(s, v)] = d
    # A node on a cycle reaches itself: the shortest cycle through it.
    for s in adj:
        best = None
        q = deque([(v, 1) for v in adj[s]])
        seen = set()
        while q:
            u, d = q.popleft()
            if u == s:
                best = d
                break
            if u in seen:
                continue
            seen.add(u)
            q.extend((v, d + 1) for v in adj.get(u, ()))
        if best is not None:
            out[(s, s)] = best
    return out


def test_reachability_matches_breadth_first_search(spark):
    rng = random.Random(7)
    nodes = [f"p{i}" for i in range(25)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)}
    edges |= {("p0", "p1"), ("p1", "p2"), ("p2", "p0")}  # a cycle
    graph = spark.createDataFrame([("npm", a, "npm", b) for a, b in edges],
                                  "src_eco string, src string, dst_eco string, dst string")
    got = {(r.src, r.dst): r.dist for r in G.reachability(graph).collect()}
    assert got == bfs_pairs(edges)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    ids = [f"ID-{i:03d}" for i in range(40)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(30)]
    parent = {i: i for a, b in pairs for i in (a, b)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    random.Random(3).shuffle(chain)
    df = spark.createDataFrame([*chain, ("solo", "solo"), (None, "x")], "a string, b string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert got == {**{f"n{i:04d}": "n0000" for i in range(301)}, "solo": "solo"}
