"""Traverse chains of linked rows, which may have any length, merge or contain cycles.

Links are (node, next) rows, one per node. Long chains are traversed by pointer doubling: each
iteration doubles the distance a link spans, so a chain of n links takes log2(n) iterations.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.lookup import lookup
from shelfwork.scratch import materialize_with_metrics

LINKS_PER_TASK = 20_000


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Follow each (node, next) link to the end of its chain and return (node, end, hops).

    `end` is the first value reached that is not itself a node. `end` and `hops` are null if the
    path enters a cycle.
    """
    paths = links.select(
        "node",
        F.col("next").alias("end"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("arrived"),
    )
    state = materialize_with_metrics(paths, walking=F.count("*"))
    while state.metrics["walking"]:
        next_df = state.renamed(
            node="end", end="next_end", hops="next_hops", arrived="next_arrived"
        )
        advanced = lookup(
            state.table.filter(~F.col("arrived")), next_df, ["end"], "left"
        ).select(
            "node",
            F.coalesce("next_end", "end").alias("end"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        prev_unresolved = state.metrics["walking"]
        state = materialize_with_metrics(
            state.table.filter("arrived").unionByName(advanced),
            walking=F.count_if(~F.col("arrived")),
        )
        # Each iteration resolves at least one path, unless all remaining paths enter a cycle.
        if state.metrics["walking"] == prev_unresolved:
            break
    return state.table.select(
        "node",
        *(
            F.when(F.col("arrived"), F.col(name)).alias(name)
            for name in ("end", "hops")
        ),
    )


def _traverse_chains(chains: pa.Array) -> pa.Array:
    """Return each chain's link ids in traversal order, starting at the link with a null node."""
    paths = []
    for chain in chains.to_pylist():
        unvisited = {link["node"]: link for link in chain}
        path, link = [], unvisited.pop(None, None)
        while link is not None:
            path.append(link["id"])
            link = unvisited.pop(link["next"], None)
        paths.append(path)
    return pa.array(paths, pa.list_(pa.int64()))


def _positions_by_traversal(links: DataFrame) -> DataFrame:
    chains = links.groupBy("chain").agg(
        F.collect_list(F.struct("id", "node", "next")).alias("all")
    )
    steps = chains.select(
        F.posexplode(F.arrow_udf(_traverse_chains, "array<bigint>")("all"))
    )
    return steps.select(F.col("col").alias("id"), (F.col("pos") + 1).alias("position"))


def _positions_by_pointer_doubling(links: DataFrame) -> DataFrame:
    head_position = F.when(F.col("node").isNull(), F.lit(1).cast("bigint"))
    state = materialize_with_metrics(
        links.withColumn("position", head_position), placed=F.count("position")
    )
    num_resolved, span = 0, 1
    while state.metrics["placed"] > num_resolved:
        num_resolved = state.metrics["placed"]
        reached = (
            state.table.dropna(subset=["position", "next"])
            .groupBy("chain", F.col("next").alias("node"))
            .agg((F.min("position") + span).alias("reached_at"))
        )
        next_df = state.renamed(chain="chain", node="next", next="after_next")
        doubled_links = lookup(state.table, next_df, ["chain", "next"], "left")
        advanced = doubled_links.join(reached, ["chain", "node"], "left").select(
            "id",
            "chain",
            "node",
            F.col("after_next").alias("next"),
            F.coalesce("position", "reached_at").alias("position"),
        )
        state = materialize_with_metrics(advanced, placed=F.count("position"))
        span *= 2
    resolved_links = state.table.dropna(subset=["position"])
    return resolved_links.select("id", F.col("position").cast("int"))


def compute_chain_positions(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (id, position) for each link reachable from its chain's head, numbered from 1.

    `links` has columns (id, chain, node, next) and is scanned several times. A chain starts at
    the link with a null node and stops before revisiting a link. Chains of up to `links_per_task`
    links are each traversed in a single task; larger ones use distributed pointer doubling.
    """
    large_ids = (
        links.groupBy("chain")
        .count()
        .filter(F.col("count") > links_per_task)
        .select("chain")
    )
    if large_ids.isEmpty():
        return _positions_by_traversal(links)
    large_chains = materialize_with_metrics(large_ids)
    small_positions = _positions_by_traversal(
        lookup(links, large_chains, ["chain"], "left_anti")
    )
    large_positions = _positions_by_pointer_doubling(
        lookup(links, large_chains, ["chain"], "left_semi")
    )
    return small_positions.unionByName(large_positions)
