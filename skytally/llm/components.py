"""Distributed connected components for graphs too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import materialize

EDGES_SCHEMA = "links array<struct<a: long, b: long>>"

_EDGES_PER_TASK = 1_000_000


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> list[tuple]:
    """Return at most one edge per node while preserving the connectivity of ``adjacency``.

    ``adjacency[i, j]`` is true if there is an edge between ``left[i]`` and ``right[j]``.
    """
    adjacency = adjacency & (left[:, None] != right)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = np.ones(len(right), bool)
    edges = []
    for root in np.flatnonzero(unvisited_rows):
        rows = [root] if unvisited_rows[root] else []
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
            discovered = right[columns].tolist() + left[rows].tolist()
            edges += [(int(left[root]), node) for node in discovered]
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by ``edges`` (a, b).

    Each iteration contracts every node into the node with the lowest hash among itself and its
    neighbours, then drops self-loops and duplicate edges. The graph shrinks by a constant factor,
    so even long chains converge in a few iterations. Each component's id is one of its node ids.
    """
    edges = materialize(_normalize_edges(edges), "links")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    history = []
    while num_edges := edges.count():
        num_partitions = max(parallelism, num_edges // _EDGES_PER_TASK)
        contractions = materialize(
            _compute_contractions(edges).coalesce(num_partitions), "moves"
        )
        contracted = _apply_contractions(
            _apply_contractions(edges, "a", contractions), "b", contractions
        )
        edges = materialize(
            _normalize_edges(contracted).coalesce(num_partitions), "links"
        )
        history.append(contractions)
    components = history.pop() if history else edges.toDF("node", "component")
    for contractions in reversed(history):
        components = _apply_contractions(contractions, "component", components)
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labelled = df.withColumn("component", F.col(node_col))
    return _apply_contractions(labelled, "component", connected_components(edges))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _compute_contractions(edges: DataFrame) -> DataFrame:
    target = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), target.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer")).alias("component")
    )


def _apply_contractions(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their components, keeping unmapped ids unchanged.

    Nothing depends on the join's output partitioning, so Spark is free to split skewed partitions
    caused by high-degree nodes.
    """
    mapping = mapping.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)
