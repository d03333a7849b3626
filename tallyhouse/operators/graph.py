"""Iterative graph algorithms. Each iteration is staged in shared storage, so executor loss costs one iteration."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr

from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import fits_broadcast, lookup, repeated_lookup
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.sources.scratch import stage

# Most searches converge within this many iterations, so shortcut paths are not worth building before then.
SINGLE_HOP_STEPS = 12

# Staged frontiers are compacted once there are more than this many, which keeps each query plan small.
MAX_FRONTIERS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected edges ``(source, target)``.

    Each component is labelled with an arbitrary member node. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the smallest hash, which
    shrinks the graph by a constant factor per iteration. Even long chains take only O(log n) iterations.
    """
    symmetric_edges = stage(
        edges.selectExpr("stack(2, source, target, target, source) AS (source, target)")
    )
    mappings = []
    for seed in count():
        source_key, target_key = (
            f"struct(xxhash64({endpoint}, {seed}), {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        representative = expr(f"min(least({source_key}, {target_key})).node AS merged")
        mapping = stage(
            symmetric_edges.groupBy(expr("source AS node")).agg(representative)
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(symmetric_edges, "source", mapping, "target"),
            "target",
            mapping,
            "source",
        )
        symmetric_edges = stage(relabelled.filter("source != target").distinct())
        if symmetric_edges.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse processes each node only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "merged", components, "node")
    return components.withColumnRenamed("merged", "component")


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, row_id: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative from ``mapping``, if it has one."""
    joined = lookup(
        df,
        mapping.selectExpr(f"node AS {node_col}", "merged AS _into"),
        [node_col],
        row_id=[row_id],
    )
    return joined.withColumn(node_col, coalesce("_into", node_col)).drop("_into")


def earliest_arrivals(
    edges: DataFrame, start_nodes: DataFrame, plain_steps: int = SINGLE_HOP_STEPS
) -> DataFrame:
    """Return ``(node, reached)``, the earliest arrival time at each node reachable from ``start_nodes``.

    ``start_nodes`` has the same schema. ``edges`` holds materialized temporal edges ``(source, target, t)``, each
    traversable if its source was reached at or before ``t``. Each iteration expands the nodes whose arrival time
    just improved and writes only the next frontier, stopping when it is empty. After ``plain_steps`` iterations,
    the search also follows shortcut paths of doubling length, so a long chain does not need one iteration per edge.
    """
    frontier = stage(_min_arrival_per_node([start_nodes]))
    frontiers = [frontier]
    shortcuts = chain(repeat(None, plain_steps), _iter_shortcut_paths(edges))
    with repeated_lookup(edges, ["source"], row_id=["target", "t"]) as join_edges:
        while not frontier.isEmpty():
            if len(frontiers) > MAX_FRONTIERS:
                frontiers = [stage(_min_arrival_per_node(frontiers))]
            visited = union_all(frontiers)
            routes = join_edges(
                frontier.selectExpr("node AS source", "reached")
            ).selectExpr("*", "t AS arrived")
            if (paths := next(shortcuts)) is not None:
                sources = visited.selectExpr("node AS source", "reached")
                routes = union_all(
                    [
                        routes,
                        lookup(
                            paths, sources, ["source"], "inner", ["target", "arrived"]
                        ),
                    ]
                )
            arrivals = routes.filter("t >= reached").selectExpr(
                "target AS node", "arrived"
            )
            frontier = stage(_find_improved_arrivals(visited, arrivals))
            frontiers.append(frontier)
    return stage(_min_arrival_per_node(frontiers))


def _min_arrival_per_node(frontiers: list[DataFrame]) -> DataFrame:
    return union_all(frontiers).groupBy("node").agg(F.min("reached").alias("reached"))


def _find_improved_arrivals(visited: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the nodes in ``arrivals`` that are new or reached earlier than in ``visited``.

    When ``arrivals`` is small, a broadcast semi join avoids shuffling all of a large ``visited``.
    """
    if not fits_broadcast(visited):
        arrivals = stage(
            arrivals.groupBy("node").agg(F.min("arrived").alias("arrived"))
        )
        if fits_broadcast(arrivals):
            visited = visited.join(broadcast(arrivals), "node", "left_semi")
    earliest = (
        union_all([visited, arrivals])
        .groupBy("node")
        .agg(expr("min(reached) AS before"), expr("min(arrived) AS reached"))
    )
    return earliest.filter("before IS NULL OR reached < before").select(
        "node", "reached"
    )


def _iter_shortcut_paths(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield paths ``(source, t, target, arrived)`` of 2, 4, 8, ... edges, restarting when none remain.

    Each arrival is traced back along a single route, through the latest preceding arrival at its source
    (``fed``) regardless of age, so paths never outnumber edges. Every path is valid, but the set is not exhaustive.
    """
    hops = top_n_per_key(
        edges.selectExpr("source", "t", "target", "t AS arrived"),
        ["target", "arrived"],
        ["source"],
    )
    arrivals = hops.selectExpr(
        "target AS source", "arrived AS t", "arrived AS received"
    )
    # Arrival rows have a null target, so they sort before outgoing edges with the same timestamp.
    window = BlockedWindow(["source"], ["t", "target"])
    with_predecessors = window.with_latest(
        window.split(union_all([hops, arrivals])), "received", "fed"
    )
    single_hops = stage(
        with_predecessors.filter("received IS NULL").select(*hops.columns, "fed")
    )
    paths = single_hops
    while True:
        prefixes = paths.selectExpr(
            "source", "t", "fed", "target AS via", "arrived AS via_time"
        )
        suffixes = paths.filter("fed IS NOT NULL").selectExpr(
            "source AS via", "fed AS via_time", "target", "arrived"
        )
        paths = stage(
            lookup(
                suffixes, prefixes, ["via", "via_time"], "inner", ["target", "arrived"]
            ).select(single_hops.columns)
        )
        yield paths
        if paths.isEmpty():
            paths = single_hops


def personalised_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    """Return ``(node, base, score)`` after a fixed number of synchronous iterations, starting from the base weights.

    ``nodes`` is ``(node, base)`` with weights that sum to 1, and ``edges`` is ``(source, target,
    weight)``. In each iteration, a node propagates a ``damping`` fraction of its score along its outgoing
    edges in proportion to their weights. The remaining mass is redistributed by base weight.

    A dangling node's score does not affect other nodes, so it is computed only in the last iteration.
    """
    weights = stage(
        edges.groupBy("source", "target").agg(
            F.sum("weight").cast("double").alias("weight")
        )
    )
    outflows = weights.groupBy(expr("source AS node")).agg(
        expr("sum(weight) AS outflow")
    )
    all_nodes = stage(
        nodes.join(outflows, "node", "left").withColumn("score", col("base"))
    )
    if num_iterations < 1:
        return all_nodes.drop("outflow")
    scores = all_nodes.filter("outflow > 0")
    non_dangling_edges = stage(
        lookup(
            weights,
            scores.selectExpr("node AS target"),
            ["target"],
            "left_semi",
            ["source"],
        )
    )
    with repeated_lookup(
        non_dangling_edges, ["source"], row_id=["target"]
    ) as join_edges:
        for _ in range(num_iterations - 1):
            scores = _propagate_scores(scores, scores, join_edges, damping)
    join_all_edges = partial(
        lookup, weights, keys=["source"], how="inner", row_id=["target"]
    )
    return _propagate_scores(scores, all_nodes, join_all_edges, damping).drop("outflow")


def _propagate_scores(
    scores: DataFrame,
    targets: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
) -> DataFrame:
    """Run one PageRank iteration and return ``targets`` with updated scores."""
    sources = scores.filter("outflow > 0 AND score > 0")
    scores_per_weight = sources.selectExpr(
        "node AS source", f"{damping}D * score / outflow AS per_weight"
    )
    contributions = join_edges(scores_per_weight).selectExpr(
        "target AS node", "per_weight * weight AS score"
    )
    teleport_mass = sources.selectExpr(
        f"1 - {damping}D * coalesce(sum(score), 0)"
    ).scalar()
    all_contributions = union_all(
        [targets.withColumn("score", col("base") * teleport_mass), contributions]
    )
    agg_exprs = (
        expr("max(base) AS base"),
        expr("max(outflow) AS outflow"),
        expr("sum(score) AS score"),
    )
    return stage(all_contributions.groupBy("node").agg(*agg_exprs))
