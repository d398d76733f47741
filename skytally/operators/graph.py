"""Graph algorithms built on iterative joins. Each runs to convergence, with no iteration limit."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import salted_join
from skytally.session import truncate_lineage

_MAX_BROADCAST_EDGES = 1_000_000
_STEPS_PER_PASS = 6


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank of each node from edges with ``origin``, ``destination`` and ``weight``.

    Teleportation and dangling nodes both distribute rank uniformly, so the ranks are proportional
    to the fixed point of ``visits = 1 + damping * inflow``. Each step is a join and a sum. A pass
    runs several steps as one job, and iteration stops once the largest relative change in
    ``visits`` over a pass is at most ``tolerance``.

    The residual error soon decays by a factor of ``damping`` per step, so every other pass is
    extrapolated to its limit (Haveliwala et al., "Computing PageRank using Power Extrapolation").
    """
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = edges.join(out_weights, "origin").select(
        F.col("origin").alias("node"), "destination", share
    )
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    nodes = edges.select(
        F.explode(F.array("origin", "destination")).alias("node")
    ).distinct()
    transitions = truncate_lineage(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )
    transitions = (
        F.broadcast(transitions)
        if transitions.count() <= _MAX_BROADCAST_EDGES
        else transitions
    )

    current = F.col("visits")
    previous = F.col("before")
    inflow = F.sum(F.col("share") * current)
    decay = damping**_STEPS_PER_PASS
    visits = truncate_lineage(nodes.withColumn("visits", F.lit(1 / (1 - damping))))
    extrapolate = False
    while True:
        previous_visits = visits.withColumnRenamed("visits", "before")
        for _ in range(_STEPS_PER_PASS):
            contributions = visits.join(transitions, "node").groupBy(
                F.col("destination").alias("node")
            )
            visits = contributions.agg((1 + inflow).alias("visits"))
        joined = truncate_lineage(visits.join(previous_visits, "node"))
        max_relative_change, total = joined.agg(
            F.max(F.abs(1 - previous / current)), F.sum(current)
        ).first()
        if (max_relative_change or 0) <= tolerance:
            return joined.select("node", (current / F.lit(total)).alias("rank"))
        extrapolated = F.greatest(
            (current - decay * previous) / (1 - decay), F.lit(1.0)
        )
        visits = joined.select(
            "node", (extrapolated if extrapolate else current).alias("visits")
        )
        # With slower decay, extrapolation could amplify an error that oscillates between nodes.
        extrapolate = not extrapolate and decay < 0.45


def shortest_path_costs(
    edges: DataFrame, extend_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` holds the single-hop paths, one per pair. ``extend_paths`` extends paths by one hop;
    it only receives those whose cost improved in the previous iteration.
    """
    keys = ("origin", "destination")
    has_distinct_endpoints = F.col("origin") != F.col("destination")
    best_costs = edges.filter(has_distinct_endpoints).select(
        *keys, "cost", F.lit(True).alias("improved")
    )
    while True:
        best_costs = truncate_lineage(best_costs)
        frontier = best_costs.filter("improved").drop("improved")
        if frontier.isEmpty():
            return best_costs.drop("improved")
        previous_costs = best_costs.select(*keys, "cost", F.col("cost").alias("known"))
        best_costs = (
            previous_costs.unionByName(
                extend_paths(frontier).filter(has_distinct_endpoints),
                allowMissingColumns=True,
            )
            .groupBy(*keys)
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )


def find_roots(forest: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``node`` of a forest, given its ``parent`` or null.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, so the number
    of iterations is logarithmic in the depth. Nodes whose root is resolved are not shuffled again
    on the left side of the join.
    """
    has_parent = F.col("parent").isNotNull()
    nodes = forest.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("root"),
        has_parent.cast("int").alias("depth"),
        has_parent.alias("seeking"),
    )
    while True:
        nodes = truncate_lineage(nodes)
        unresolved = nodes.filter("seeking")
        if unresolved.isEmpty():
            return nodes.drop("seeking")
        ancestors = nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "seeking").alias("ancestor"),
        )
        updated = salted_join(unresolved, ancestors, ["root"], by="node").select(
            "node",
            "parent",
            "ancestor.root",
            (F.col("depth") + F.col("ancestor.depth")).alias("depth"),
            "ancestor.seeking",
        )
        nodes = nodes.filter(~F.col("seeking")).unionByName(updated)
