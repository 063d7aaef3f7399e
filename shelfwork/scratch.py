"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from shelfwork import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfwork-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, without creating it."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage. Use for expensive, reused results."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as compressed Parquet to allow column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated uncompressed size."""

    table: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]

    def renamed(self, **aliases: str) -> "Measured":
        """Select and rename the given columns. The original size remains an upper bound."""
        columns = (F.col(old).alias(new) for old, new in aliases.items())
        return replace(self, table=self.table.select(*columns))

    def distinct(self) -> "Measured":
        """Deduplicate rows. The original row count and size remain upper bounds."""
        return replace(self, table=self.table.distinct())


Materializer = Callable[[DataFrame], Measured]


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, NumericType | BooleanType):
        return F.lit(8)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 24 + 9 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("bigint")
    return 16 + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))


def _size(df: DataFrame) -> list[Column]:
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), F.lit(8).cast("bigint")
    )
    return [
        F.count("*").alias("rows"),
        F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"),
    ]


def measure_materialized(df: DataFrame) -> Measured:
    """Compute the row count and size of a stored or cached DataFrame without rewriting it."""
    return Measured(df, *df.agg(*_size(df)).first(), {})


def _write_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> Measured:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    df.observe(observation, *_size(df), *metric_cols).write.parquet(path)
    stats = observation.get
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return Measured(table, stats.pop("rows"), stats.pop("bytes"), stats)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> Measured:
    """Write `df` to the scratch directory and estimate its uncompressed size in the same pass.

    `metrics` are extra aggregates to collect. Use this to truncate lineage in loops: unlike a
    checkpoint, a written table does not inherit size estimates that grow with every join.
    """
    return _write_with_metrics(df, new_scratch_path(df.sparkSession, "table"), metrics)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_with_metrics` for large tables scoped to the block.

    Tables are written to a new directory that is deleted on exit. Inside the block, Spark removes
    each query's shuffle files when it finishes, so that long jobs do not fill the local disks.
    """
    work_dir = new_scratch_path(spark, "work")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda df: _write_with_metrics(df, f"{work_dir}/{uuid.uuid4().hex}", {})
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
        fs, hadoop_path = files.get_fs_and_path(spark, work_dir)
        fs.delete(hadoop_path, True)
