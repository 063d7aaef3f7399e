"""List files and read byte ranges directly from Spark tasks.

Spark's built-in sources only read binary files in full, and skip empty files and names that start
with `_` or `.`. This module uses Arrow instead, so files must be accessible to Arrow from every
executor: on a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import files
from shelfwork.operators.rows import flat_map

LISTING_SCHEMA = "path string, length bigint, file_path string, delivered_at timestamp"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def read_range(uri: str, start: int, length: int) -> bytes:
    """Read exactly `length` bytes from a file at offset `start`."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        content = file.read_at(length, start)
    if len(content) < length:
        raise OSError(f"{uri} is shorter than when it was listed")
    return content


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively, with `file_path` relative to `directory`.

    Every Spark action on the result lists the directory again.
    """
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"{directory} does not exist")
    directory = files.qualify_path(spark, directory)

    def iter_files(_: dict) -> Iterator[dict]:
        filesystem, root = resolve_filesystem(directory)
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
            if entry.is_file:
                relative_path = entry.path[len(root) :].lstrip("/")
                path_fields = {
                    "path": f"{directory}/{relative_path}",
                    "file_path": relative_path,
                }
                yield path_fields | {"length": entry.size, "delivered_at": entry.mtime}

    return flat_map(spark.range(1, numPartitions=1), iter_files, LISTING_SCHEMA)


def repartition_by_bytes(df: DataFrame, bytes_per_task: int = 128 << 20) -> DataFrame:
    """Repartition by the total bytes to read (the sum of `length`), which Spark cannot estimate."""
    count, total_bytes = df.agg(F.count("*"), F.sum("length")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(count, max(2 * cores, total_bytes // bytes_per_task)))
        if count
        else df
    )
