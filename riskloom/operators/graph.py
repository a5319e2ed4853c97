"""Graph jobs over DataFrames: dependency reachability and id clusters.

Both are iterative joins driven by a short loop on the driver that only
asks whether a round produced anything; the data never leaves the
executors. Each round's output is written as a stage table under
``spark.checkpoint.dir``, so lineage stays one round deep and a lost
executor costs at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_python_name
from ..session import materialize

# The union of found pairs is rewritten as one table every this many rounds.
COMPACT_EVERY = 4
# How often a walk sets nodes without a way on aside.
LATE_STEPS = 2


def dependency_graph(packages: DataFrame, edges: DataFrame, conda_deps: DataFrame) -> DataFrame:
    """src_eco, src, dst_eco, dst: resolved edges between ok packages.

    PyPI names match after folding on both sides; other ecosystems match
    exactly. Unresolved dependency names are dropped.
    """
    ok = packages.where(F.col("status") == "ok").select("ecosystem", "name")
    key = F.when(F.col("ecosystem") == "pypi", fold_python_name(F.col("name"))).otherwise(F.col("name"))
    nodes = ok.select(F.col("ecosystem").alias("dst_eco"), F.col("name").alias("dst"),
                      key.alias("_key"))
    raw = edges.select("ecosystem", "package", "dep_name").unionByName(
        conda_deps.select(F.lit("conda").alias("ecosystem"), "package", "dep_name"))
    dkey = F.when(F.col("ecosystem") == "pypi", fold_python_name(F.col("dep_name"))).otherwise(F.col("dep_name"))
    raw = raw.select(F.col("ecosystem").alias("src_eco"), F.col("package").alias("src"),
                     dkey.alias("_key")).distinct()
    raw = raw.join(ok.select(F.col("ecosystem").alias("src_eco"), F.col("name").alias("src")),
                   ["src_eco", "src"], "left_semi")
    return (raw.join(nodes, (raw.src_eco == nodes.dst_eco) & (raw._key == nodes._key))
            .select("src_eco", "src", "dst_eco", "dst").distinct())


def numbered(packages: DataFrame, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``packages`` with a number ``id`` each, and the graph as src, dst between these numbers.

    What a walk through the graph finds is far larger than the graph, and numbers keep its rows narrow.
    They follow the order of ecosystem and name.
    """
    packages = materialize(packages.orderBy("ecosystem", "name").select(
        (F.monotonically_increasing_id() + 1).alias("id"), *packages.columns), "package-numbers")
    edges = graph
    for side in ("src", "dst"):
        ids = packages.select(F.col("ecosystem").alias(f"{side}_eco"), F.col("name").alias(side), F.col("id").alias(f"{side}_id"))
        edges = edges.join(ids, [f"{side}_eco", side])
    return packages, materialize(edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), "numbered-graph")


def reachability(graph: DataFrame) -> DataFrame:
    """The columns of ``graph`` and dist: every package reachable from each
    package by one or more edges, with its shortest path length.

    A package is either src_eco, src (and dst_eco, dst) or a number, src
    (and dst). Walks go from each package to its dependents, as most
    packages have none and so end the walk.
    """
    sides = {"node": "src", "label": "dst"}
    named = "src_eco" in graph.columns
    ends = {to: F.struct(F.col(f"{side}_eco").alias("eco"), F.col(side).alias("name")) if named else F.col(side)
            for to, side in sides.items()}
    pairs = graph.select(*(end.alias(to) for to, end in ends.items())).distinct()
    found = _walk(pairs.withColumn("dist", F.lit(1)), pairs.select(F.col("label").alias("node"), F.col("node").alias("next")))
    if not named:
        return found.select(F.col("node").alias("src"), F.col("label").alias("dst"), "dist")
    return found.select(F.col("node.eco").alias("src_eco"), F.col("node.name").alias("src"),
                        F.col("label.eco").alias("dst_eco"), F.col("label.name").alias("dst"), "dist")


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the least node id of each node's connected component,
    for an undirected edge list (a, b); null ends are ignored.

    Alternating stars: each round first links every node's larger neighbours,
    then its smaller ones, to the least node around it. Paths shorten with
    every round, so a chain of n nodes takes some log n rounds. Only minima
    are combined per node, and no node's neighbours are gathered in one row.
    """
    links = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        links = (both.join(least, "node").where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        least = links.groupBy("node").agg(F.min("near").alias("least"))
        links = links.join(least, "node")
        links = materialize(
            links.select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(links.select("node", F.col("least").alias("near")))
            .where(F.col("node") != F.col("near")).distinct(), "component-links")
        # Equal counts and hash sums of two rounds mean equal links.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    alone = (edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
             .join(links.select("node").unionByName(roots.select("node")), "node", "left_anti"))
    return (links.select("node", F.col("near").alias("component")).unionByName(roots)
            .unionByName(alone.select("node", F.col("node").alias("component"))))


def spread(start: DataFrame, edges: DataFrame) -> DataFrame:
    """label, node, dist: each node that every label reaches from its start nodes (label, node), with
    the fewest edges (node, next) it takes; start nodes have distance 0."""
    return _walk(start.select("label", "node").distinct().withColumn("dist", F.lit(0)), edges)


def _walk(start: DataFrame, edges: DataFrame, late: int = LATE_STEPS) -> DataFrame:
    """label, node, dist: ``start``, whose rows have one distance, and all that edges lead to from there.

    Nodes without a way on are most of a dependency graph and of what is found, but nothing follows
    from them. They are left out of the rounds and added in one step at the end; without them others
    have no way on, so this is done ``late`` times.
    """
    if not late:
        return _walk_in_rounds(start, edges)
    onward = edges.where(F.col("node") != F.col("next")).select(F.col("node").alias("next"), F.lit(True).alias("onward")).distinct()
    edges = materialize(edges.where(F.col("node") != F.col("next")).join(onward.hint("merge"), "next", "left"), "walk-edges")
    found = materialize(_walk(start, edges.where("onward").select("node", "next"), late - 1), "walk-found")
    last = found.join(edges.where("onward is null").hint("merge"), "node").select("label", F.col("next").alias("node"), (F.col("dist") + 1).alias("dist"))
    return found.unionByName(last).groupBy("label", "node").agg(F.min("dist").alias("dist"))


def _walk_in_rounds(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``_walk`` breadth-first: rounds extend only what the last one found, so there are as many as the
    longest distance. Their joins are shuffled, as broadcasts of all rounds would add up on the driver."""
    known = frontier = start
    round_no = 0
    while True:
        round_no += 1
        step = frontier.join(edges.hint("merge"), "node").select("label", F.col("next").alias("node"), (F.col("dist") + 1).alias("dist")).distinct()
        frontier = materialize(step.join(known.hint("merge"), ["label", "node"], "left_anti"), "walk-round")
        if frontier.isEmpty():
            return known
        known = known.unionByName(frontier)
        if round_no % COMPACT_EVERY == 0:
            known = materialize(known, "walk-known")


def nearest_carriers(carried: DataFrame, edges: DataFrame) -> DataFrame:
    """node, label, carrier, dist: for each node and label the nearest other node that carries it, among
    those that edges (node, next) lead to; of several at one distance the least.

    ``carried`` has node and label. Carriers pass their labels back along the edges. Every node keeps the
    two nearest per label: a node on a cycle meets itself again and then needs the second. No more are
    needed, as whatever is nearest through a neighbour is among the neighbour's own two. All that is
    stored is therefore two rows per node and label, not every path. Nodes that no edge leads to, usually
    most, pass nothing back: they take the nearest of their neighbours in one step at the end.
    """
    edges = edges.where(F.col("node") != F.col("next")).select("node", "next")
    passing = edges.select(F.col("next").alias("node"), F.lit(True).alias("passing")).distinct()
    edges = materialize(edges.join(passing.hint("merge"), "node", "left"), "carrier-edges")
    known = frontier = materialize(
        carried.join(passing.hint("merge"), "node", "left_semi")
        .select("node", "label", F.col("node").alias("carrier"), F.lit(0).alias("dist")).distinct(), "carriers-start")
    back = edges.select(F.col("next").alias("node"), F.col("node").alias("before"), "passing")
    nearest_first = Window.partitionBy("node", "label").orderBy("carrier")
    round_no = 0
    while True:
        round_no += 1
        met = (frontier.join(back.where("passing").hint("merge"), "node")
               .select(F.col("before").alias("node"), "label", "carrier").distinct())
        # One or two carriers are held: the least and the greatest.
        held = known.groupBy("node", "label").agg(F.min("carrier").alias("one"), F.max("carrier").alias("other"))
        room = F.when(F.col("one").isNull(), 2).when(F.col("one") == F.col("other"), 1).otherwise(0)
        frontier = materialize(
            met.join(held.hint("merge"), ["node", "label"], "left").withColumn("room", room)
            .where((F.col("room") == 2) | (F.col("room") == 1) & (F.col("carrier") != F.col("one")))
            .withColumn("place", F.row_number().over(nearest_first)).where("place <= room")
            .select("node", "label", "carrier", F.lit(round_no).alias("dist")), "carriers-round")
        if frontier.isEmpty():
            break
        known = known.unionByName(frontier)
        if round_no % COMPACT_EVERY == 0:
            known = materialize(known, "carriers-known")
    nearest = known.groupBy("node", "label").agg(F.min(F.struct("dist", "carrier")).alias("nearest"))
    last = (nearest.join(back.where("passing is null").hint("merge"), "node")
            .select(F.col("before").alias("node"), "label", "nearest.carrier", (F.col("nearest.dist") + 1).alias("dist")))
    return (known.where(F.col("carrier") != F.col("node")).unionByName(last).groupBy("node", "label")
            .agg(F.min(F.struct("dist", "carrier")).alias("nearest")).select("node", "label", "nearest.carrier", "nearest.dist"))


def _on_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lead from a node without way in or to one without way out.

    What is left lies on cycles or between them.
    """
    left = edges.count()
    while True:
        entered, leaving = edges.select(F.col("next").alias("node")), edges.select(F.col("node").alias("next"))
        edges = materialize(edges.join(entered.distinct().hint("merge"), "node", "left_semi")
                            .join(leaving.distinct().hint("merge"), "next", "left_semi"), "cycle-edges")
        before, left = left, edges.count()
        if left == before:
            return edges.select("node", "next")


def _least_before(edges: DataFrame) -> DataFrame:
    """node, least: the least node among each node and all that lead to it."""
    known = edges.select(F.explode(F.array("node", "next")).alias("node")).distinct().withColumn("least", F.col("node"))
    frontier = known
    while True:
        met = frontier.join(edges.hint("merge"), "node").groupBy(F.col("next").alias("node")).agg(F.min("least").alias("met"))
        better = F.coalesce(F.col("met") < F.col("least"), F.lit(False))
        known = materialize(known.select("node", "least").join(met.hint("merge"), "node", "left").select(
            "node", F.when(better, F.col("met")).otherwise(F.col("least")).alias("least"), better.alias("changed")), "least-before")
        frontier = known.where("changed").select("node", "least")
        if frontier.isEmpty():
            return known.select("node", "least")


def cycle_groups(edges: DataFrame) -> DataFrame:
    """node, component: nodes that reach each other along edges (node, next), under the least node of
    their group; nodes on no cycle are left out, and so are those that only lead to themselves.

    Every node learns the least node that leads to it. Those that lead back to it form its group.
    Groups found leave the graph, which frees what they hid, until no cycle is left.
    """
    found = []
    edges = edges.where(F.col("node") != F.col("next")).select("node", "next").distinct()
    while True:
        edges = _on_cycles(edges)
        if edges.isEmpty():
            break
        least = _least_before(edges)
        # Only nodes with the same least node can be in its group.
        alike = (edges.join(least.hint("merge"), "node")
                 .join(least.select(F.col("node").alias("next"), F.col("least").alias("its_least")).hint("merge"), "next")
                 .where(F.col("least") == F.col("its_least")))
        roots = least.where(F.col("node") == F.col("least")).select(F.col("node").alias("label"), "node")
        groups = spread(roots, alike.select(F.col("next").alias("node"), F.col("node").alias("next")))
        groups = materialize(groups.select("node", F.col("label").alias("component")), "cycle-groups")
        found.append(groups)
        edges = (edges.join(groups.hint("merge"), "node", "left_anti")
                 .join(groups.select(F.col("node").alias("next")).hint("merge"), "next", "left_anti"))
    if not found:
        return edges.select("node", F.col("node").alias("component"))
    # A least node that no other leads back to is alone and no group.
    every = reduce(DataFrame.unionByName, found)
    shared = every.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component")
    return every.join(shared, "component", "left_semi").select("node", "component")
