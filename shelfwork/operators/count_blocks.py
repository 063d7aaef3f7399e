"""Pack document term counts into dense NumPy blocks and compute exact corpus-wide sums."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Target number of elements per block of documents, chosen to fit in the CPU cache.
_BLOCK_CELLS = 250_000
# Fixed-point scale for fractional token counts. Integer sums don't depend on summation order.
_UNITS_PER_TOKEN = 1 << 20
# Partial sums are merged on the executors if together they exceed this many elements.
_MAX_COLLECTED_CELLS = 4_000_000
_SUMS_SCHEMA = "place bigint, units array<bigint>"

# Maps likelihoods of shape (documents, terms, topics) and counts to per-document topic weights.
WeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def iter_padded_blocks(
    term_ids: pa.Array, counts: pa.Array, topics: int
) -> Iterator[tuple]:
    """Yield padded (row indices, term ids, counts) blocks of documents with similar lengths.

    Padding entries have a count of zero.
    """
    lengths = term_ids.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    flat_ids = term_ids.flatten().to_numpy()
    flat_counts = counts.flatten().to_numpy()
    widths = np.where(
        lengths > 0, 2 ** np.ceil(np.log2(np.maximum(lengths, 1))), 0
    ).astype(int)
    for width in np.unique(widths[widths > 0]):
        bucket = np.flatnonzero(widths == width)
        rows_per_block = max(1, _BLOCK_CELLS // (width * topics))
        for start in range(0, len(bucket), rows_per_block):
            rows = bucket[start : start + rows_per_block]
            mask = np.arange(width) < lengths[rows, None]
            indices = np.where(
                mask, offsets[rows, None] + np.arange(width), offsets[rows, None]
            )
            yield rows, flat_ids[indices], flat_counts[indices] * mask.astype(
                np.float64
            )


def compute_term_probabilities(
    likelihoods: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Return the probability of each document's terms under its topic mixture."""
    return (likelihoods @ mixtures[:, :, None])[:, :, 0]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _encode_nonzero_rows(units: np.ndarray) -> Iterator[pa.RecordBatch]:
    row_indices = np.flatnonzero(units.any(axis=1))
    yield pa.record_batch(
        {"place": row_indices, "units": to_list_array(units[row_indices])}
    )


def _sum_batches(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    units = np.zeros(shape, np.int64)
    for row_indices, values in (batch.columns for batch in batches):
        np.add.at(
            units,
            row_indices.to_numpy(),
            values.flatten().to_numpy().reshape(-1, shape[1]),
        )
    return units


def compute_topic_term_counts(
    counts_df: DataFrame, probabilities: np.ndarray, weight_fn: WeightFn
) -> np.ndarray:
    """Compute the expected token count for each term and topic across all documents.

    Each token is split across topics in proportion to the topic's probability for that term times
    the document's topic weight from `weight_fn`. Documents are not shuffled: each task aggregates
    its partition into one matrix. The result is independent of partitioning and row order.
    """
    probabilities_bc = counts_df.sparkSession.sparkContext.broadcast(probabilities)
    shape = probabilities.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = np.zeros(shape, np.int64)
        for batch in batches:
            for _, ids, counts in iter_padded_blocks(*batch.columns, shape[1]):
                likelihoods = probabilities_bc.value[ids]
                weights = weight_fn(likelihoods, counts)
                scale = (
                    _UNITS_PER_TOKEN
                    * counts
                    / compute_term_probabilities(likelihoods, weights)
                )
                increments = np.rint(
                    likelihoods * weights[:, None, :] * scale[:, :, None]
                )
                indices = ids[:, :, None].astype(np.int64) * shape[1] + np.arange(
                    shape[1]
                )
                np.add.at(
                    units.ravel(), indices.ravel(), increments.astype(np.int64).ravel()
                )
        return _encode_nonzero_rows(units)

    term_counts = counts_df.select("term_ids", "counts")
    sums = term_counts.mapInArrow(sum_partition, _SUMS_SCHEMA)
    if term_counts.rdd.getNumPartitions() * probabilities.size > _MAX_COLLECTED_CELLS:
        sums = sums.repartition("place").mapInArrow(
            lambda batches: _encode_nonzero_rows(_sum_batches(batches, shape)),
            _SUMS_SCHEMA,
        )
    collected = sums.toArrow().to_batches()
    probabilities_bc.destroy()
    return _sum_batches(collected, shape) / _UNITS_PER_TOKEN
