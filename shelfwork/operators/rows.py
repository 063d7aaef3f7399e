"""Helpers for filtering, transforming and partitioning rows."""

import itertools
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from shelfwork import files

# Compressed input size per core at which a file scan uses all cores without repartitioning.
_BYTES_PER_CORE = 4 << 20
# Rows produced in Python are flushed as an Arrow batch once they use about this much memory.
_BATCH_BYTES = 4 << 20


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_underpartitioned(df: DataFrame) -> bool:
    has_few_files = not df.isStreaming and 0 < files.count_input_files(
        df
    ) < _get_default_parallelism(df)
    return (
        has_few_files
        and files.get_input_bytes(df) < _get_default_parallelism(df) * _BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input whose file scan already uses all cores is returned unchanged, so this never shuffles
    a large table.
    """
    return (
        df.repartition(_get_default_parallelism(df)) if _is_underpartitioned(df) else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Shuffle the rows into evenly sized partitions, at least one per core."""
    return (
        df.repartition(_get_default_parallelism(df))
        if _is_underpartitioned(df)
        else df.hint("rebalance")
    )


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by `column` so that a write partitioned by it produces few files."""
    if _is_underpartitioned(df):
        return df.repartition(_get_default_parallelism(df), column)
    # Unlike a repartition, a rebalance splits skewed partitions across tasks.
    return df.hint("rebalance", column)


def _iter_hashable_columns(value: Column, kind: DataType) -> Iterator[Column]:
    if not re.search(r"map<|variant(?!:)", kind.simpleString()):
        yield value
    elif isinstance(kind, StructType):
        for field in kind:
            yield from _iter_hashable_columns(value[field.name], field.dataType)


def row_hash(df: DataFrame) -> Column:
    """Return a row hash for salting keys. Unlike a random salt, it is stable across task retries.

    Maps and variants are skipped because Spark cannot hash them; their sibling fields are included.
    """
    columns = (F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns)
    hashable_columns = map(
        _iter_hashable_columns, columns, (field.dataType for field in df.schema)
    )
    return F.xxhash64(*itertools.chain.from_iterable(hashable_columns))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `value` once per row even if it is filtered on.

    The optimizer normally inlines a column's expression into every downstream filter on it, which
    repeats expensive work. Exploding a single-element array acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each row and flatten the results, for non-Spark work such as file reads."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for output_row in itertools.chain.from_iterable(map(func, rows)):
            buffer.append(output_row)
            buffer_bytes += sum(map(sys.getsizeof, output_row.values()))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block that runs several actions on it.

    Lineage is preserved, so cached partitions are recomputed if an executor is lost.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null in any column, or in any column of `subset`."""
    return df.na.drop("any", subset=subset)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows where `column` is null, such as after a failed fetch or extraction."""
    return df.where(F.col(column).isNotNull())


def split_into_batches(
    df: DataFrame, id_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into batches by a hash of `id_col`, with each row in exactly one batch.

    Each batch is spread evenly over all input files, so it keeps all tasks busy without a shuffle.
    """
    batch_id = F.pmod(F.xxhash64(id_col), F.lit(num_batches))
    return [df.where(batch_id == index) for index in range(num_batches)]
