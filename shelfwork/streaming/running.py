"""Helpers for reading stored tables as streams and running streaming queries."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwork import files
from shelfwork.scratch import new_scratch_path
from shelfwork.sources.tables import SCHEMAS, read_table, table_path

_MAX_FILES_PER_COPIED_BATCH = 64


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land under `path`, using the named table's schema."""
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)


def replay(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay an entire stored table in micro-batches to backfill a streaming job.

    Batches consist of whole files, so a table with too few is first repartitioned into a copy.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    file_count = files.count_input_files(df)
    if file_count < num_batches:
        files_per_batch = min(
            spark.sparkContext.defaultParallelism, _MAX_FILES_PER_COPIED_BATCH
        )
        path = new_scratch_path(spark, "replay")
        file_count = num_batches * files_per_batch
        df.repartition(file_count).write.parquet(path)
    return stream_table(spark, path, name, math.ceil(file_count / num_batches))


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, to support large state.

    Every batch commits every state partition, so the default is one partition per core. The store
    and partition count are fixed for a stream's lifetime. The session config is restored on exit.
    """
    overrides = {
        "spark.sql.shuffle.partitions": partitions
        or spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its 1-based batch id.

    The query triggers every `interval`, such as `5 minutes`. If `interval` is None, it processes
    the available data and stops. Checkpoints are stored under `output`, and after a restart the
    last batch may be reprocessed with the same id.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
        )
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def run_periodically(
    spark: SparkSession, step: Callable[[], None], interval: str | None
) -> StreamingQuery:
    """Start a query that runs `step` once or every `interval`. `step` tracks its own progress."""
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        ticks, lambda *_: step(), new_scratch_path(spark, "ticks"), interval
    )


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            continue
    finally:
        for stream in streams:
            stream.stop()
