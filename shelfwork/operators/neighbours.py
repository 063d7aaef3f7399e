"""Approximate nearest neighbour search over topic mixtures by cosine similarity.

Similar mixtures share their dominant topics, so the search uses the sorted neighbourhood method:
index each row under several orderings of its top topics, sort by those keys, and compare each row
with the rows around it. The work per row is constant, even if a third of the rows are duplicates.

Recall is estimated by comparing a sample of rows against the whole table. While it is too low,
further sweeps index each row under random orderings of the topics in which it exceeds the mean.
These are weighted MinHash keys, which bring similar rows together even when all rows share the
same dominant topics. Every sweep has the same cost per row.
"""

import itertools
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.mixtures import top_topics
from shelfwork.operators.count_blocks import to_list_array
from shelfwork.operators.ranking import top_per_group
from shelfwork.scratch import checkpoint

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "id bigint, neighbour bigint, similarity double"
_RECALL_SAMPLE_SIZE = 400
_TILE_ROWS = 4096
# Topics below this fraction of the top topic's weight are excluded from the index keys.
_DOMINANT_TOPIC_SHARE = 0.2
_LEADING_TOPICS = 3
_RANDOM_ORDERS = 4
_TOPICS_PER_RANDOM_ORDER = 8


def _normalize_vectors(
    points: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate points by id and return their ids and L2-normalized vectors."""
    table = pa.table(points)
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices]
    )
    # Scale by the largest weight first to avoid overflow or underflow when squaring.
    vectors /= vectors.max(axis=1, keepdims=True)
    return ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_top_k(queries: tuple, candidates: tuple, count: int) -> pa.RecordBatch:
    """Return the `count` most similar candidates for each query, excluding self-matches."""
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    similarities = query_vectors @ candidate_vectors.T
    similarities[query_ids[:, None] == candidate_ids] = -1
    k = min(count, len(candidate_ids))
    top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:]
    scores = np.take_along_axis(similarities, top_indices, axis=1).ravel()
    pairs = {
        "id": np.repeat(query_ids, k),
        "neighbour": candidate_ids[top_indices].ravel(),
        "similarity": np.minimum(scores, 1.0),
    }
    return pa.record_batch(pairs).filter(scores >= 0)


def _rebatch(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Regroup batches into blocks of `block_size` rows; only the last may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        cutoff = len(table) // block_size * block_size
        yield from (
            table.slice(start, block_size) for start in range(0, cutoff, block_size)
        )
        remainder = table.slice(cutoff).to_batches() if cutoff < len(table) else []
    if remainder:
        yield pa.Table.from_batches(remainder)


def _index_by_topic_weight(points: DataFrame) -> DataFrame:
    """Index each row by its dominant topics, in weight order and with each pair moved first."""
    ranked_topics = F.col("leading")
    dominant_topics = F.filter(
        ranked_topics,
        lambda topic: topic["score"]
        >= ranked_topics[0]["score"] * _DOMINANT_TOPIC_SHARE,
    )
    index_keys = [dominant_topics["topic"]]
    for i, j in itertools.combinations(range(_LEADING_TOPICS), 2):
        pair = F.array_compact(
            F.array(F.get(index_keys[0], j), F.get(index_keys[0], i))
        )
        index_keys.append(F.array_union(pair, index_keys[0]))
    return points.withColumn("leading", top_topics("vector", _LEADING_TOPICS)).select(
        F.explode(F.array_distinct(F.array(*index_keys))).alias("filing"),
        (F.get(ranked_topics, 1)["score"] / ranked_topics[0]["score"]).alias("balance"),
        "id",
        "vector",
    )


def _index_by_random_topics(
    points: DataFrame, centroid: np.ndarray, seed: int
) -> DataFrame:
    """Index each row by several topic samples, weighted by squared excess over `centroid`."""
    exp_draws = np.random.default_rng(seed).exponential(
        size=(_RANDOM_ORDERS, len(centroid))
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, _TILE_ROWS):
            ids, vectors = _normalize_vectors(block)
            weights = np.maximum(vectors - centroid, 0) ** 2
            for draw_index, draw in enumerate(exp_draws):
                topic_order = np.argsort(-weights / draw, axis=1, kind="stable")
                index_keys = np.insert(
                    topic_order[:, :_TOPICS_PER_RANDOM_ORDER], 0, draw_index, axis=1
                )
                columns = {
                    "filing": to_list_array(index_keys),
                    "id": ids,
                    "vector": to_list_array(vectors),
                }
                yield pa.record_batch(columns)

    return points.mapInArrow(
        index_partition, "filing array<bigint>, id bigint, vector array<double>"
    )


def _compare_sorted_neighbours(
    indexed_df: DataFrame, reach: int, count: int
) -> DataFrame:
    """Sort by all columns except the vector and compare rows within a sliding window.

    The window covers at least `reach` rows on each side, up to the partition boundaries.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous, current = None, None
        for following in itertools.chain(_rebatch(batches, reach), [None]):
            if current is not None:
                window = pa.concat_tables(
                    b for b in (previous, current, following) if b is not None
                )
                yield _find_top_k(
                    _normalize_vectors(current), _normalize_vectors(window), count
                )
            previous, current = current, following

    # Using id as the last sort key lets range partitioning split identical mixtures across tasks.
    sort_cols = indexed_df.drop("vector").columns
    sorted_df = indexed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.select("id", "vector").mapInArrow(compare_partition, _PAIR_SCHEMA)


def _rank_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    unique_pairs = pairs.repartition("id").dropDuplicates(["id", "neighbour"])
    return top_per_group(
        unique_pairs, ["id"], [F.desc("similarity"), "neighbour"], count
    )


def _compute_sample_ground_truth(
    points: DataFrame, sample: tuple, count: int
) -> DataFrame:
    """Compute the exact top similarities (id, rank, best) for a fixed-size sample in one scan."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, _TILE_ROWS):
            yield _find_top_k(sample, _normalize_vectors(block), count)

    pairs = points.mapInArrow(compare_partition, _PAIR_SCHEMA)
    top_pairs = top_per_group(pairs, ["id"], [F.desc("similarity")], count)
    return checkpoint(top_pairs.select("id", "rank", F.col("similarity").alias("best")))


def nearest_neighbours(
    points: DataFrame,
    count: int = 5,
    tolerance: float = 0.05,
    target_recall: float = 0.96,
    reach: int = 256,
    max_sweeps: int = 16,
) -> DataFrame:
    """Return each row's `count` most similar other rows as (id, neighbour, similarity, rank).

    `points` must have a unique bigint `id` and a fixed-length, non-negative, nonzero `vector`; it
    is scanned several times. Reported similarities are exact cosines. The search continues until,
    on a sample, the fraction within `tolerance` of the true similarity at the same rank reaches
    `target_recall`. If `max_sweeps` is hit first, it logs a warning with the recall achieved.
    """
    neighbours = checkpoint(
        _rank_neighbours(
            _compare_sorted_neighbours(_index_by_topic_weight(points), reach, count),
            count,
        )
    )
    sample_rows = points.orderBy(F.xxhash64("id")).limit(_RECALL_SAMPLE_SIZE).toArrow()
    if len(sample_rows) < 2:
        return neighbours
    sample = _normalize_vectors(sample_rows)
    ground_truth = _compute_sample_ground_truth(points, sample, count)
    for sweep in itertools.count(1):
        # Safe to broadcast because the sample has a fixed size.
        joined = neighbours.join(F.broadcast(ground_truth), ["id", "rank"])
        within_tolerance = joined.filter(
            F.col("similarity") >= F.col("best") - tolerance
        )
        recall = within_tolerance.count() / ground_truth.count()
        sweeps_exhausted = recall < target_recall and sweep >= max_sweeps
        level = logging.WARNING if sweeps_exhausted else logging.INFO
        log.log(
            level,
            "sweep %d of the neighbour search reached a recall of %.3f",
            sweep,
            recall,
        )
        if recall >= target_recall or sweeps_exhausted:
            return neighbours
        pairs = _compare_sorted_neighbours(
            _index_by_random_topics(points, sample[1].mean(axis=0), sweep), reach, count
        )
        neighbours = checkpoint(
            _rank_neighbours(pairs.unionByName(neighbours.drop("rank")), count)
        )
