"""Connected components by randomized contraction.

Each iteration assigns the nodes pseudo-random priorities and merges each node into its leader: the
node with the lowest priority value it is known to be connected to (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Tasks look beyond direct neighbours by computing
the components of their local edges. The graph shrinks by a constant factor per iteration, and a
node's edges never need to be collected in a single task.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.lookup import lookup
from shelfwork.scratch import Measured, materialize_with_metrics

_BATCHES_PER_SOLVE = 200


def _find_min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while np.any(roots[left] != roots[right]):
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := list(itertools.islice(batches, _BATCHES_PER_SOLVE)):
        left, right, left_priority, right_priority = pa.Table.from_batches(
            buffered
        ).columns
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([left, right]), return_index=True, return_inverse=True
        )
        priorities = np.concatenate([left_priority, right_priority])[first_indices]
        by_priority = np.argsort(priorities, kind="stable")
        ranks = np.argsort(by_priority)
        leaders = by_priority[
            _find_min_connected_nodes(len(nodes), *np.split(ranks[endpoints], 2))[ranks]
        ]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leaders], "priority": priorities[leaders]}
        )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priorities = (
        F.xxhash64(name, F.lit(seed)).alias(f"{name}_priority") for name in ("a", "b")
    )
    return (
        edges.select("a", "b", *priorities)
        .mapInArrow(_find_local_leaders, "node bigint, leader bigint, priority bigint")
        .groupBy("node")
        .agg(F.min_by("leader", "priority").alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: Measured) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup(
        df, leaders.renamed(node=column, leader="_leader"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str
) -> DataFrame:
    """Add a `component` column to `nodes` holding a representative node of each component.

    `node_col` names a bigint column, and `edges` references its values in columns `a` and `b`.
    """
    mappings: list[Measured] = []
    remaining = materialize_with_metrics(_normalize_edges(edges))
    while remaining.rows:
        leaders = materialize_with_metrics(
            _find_leaders(remaining.table, seed=len(mappings))
        )
        mappings.append(leaders)
        remaining = materialize_with_metrics(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(remaining.table, "a", leaders), "b", leaders
                )
            )
        )

    labelled = nodes.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse to join the small tables first and the largest only once.
    composed = mappings.pop()
    while mappings:
        composed = materialize_with_metrics(
            _replace_with_leaders(mappings.pop().table, "leader", composed)
        )
    return _replace_with_leaders(labelled, "component", composed)
