"""List binary files, and write them from tasks in a way that tolerates executor loss."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import files
from shelfwork.scratch import stored
from shelfwork.sources.folders import resolve_filesystem


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list each file's `path` and `length`, skipping empty and hidden files."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(folder, "binaryFile").select("path", "length")


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    encode: Callable[[pa.RecordBatch], Iterable[bytes]],
    file_bytes: int,
) -> DataFrame:
    """Write the byte chunks from `encode` to a new folder; return each file's `path` and `length`.

    A file is closed once it reaches `file_bytes`, and chunks are never split across files. Files
    are staged under hidden names. Only those from task attempts that Spark accepts are committed
    by renaming, so a lost executor leaves no partial output visible to readers.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.qualify_path(spark, folder)
    files.create(spark, f"{folder}/_STARTED", b"")

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        chunks = itertools.chain.from_iterable(map(encode, batches))
        for first_chunk in chunks:
            name, length = f"{uuid.uuid4().hex}{suffix}", 0
            with filesystem.open_output_stream(
                f"{root}/_{name}", None, buffer_size=1 << 20
            ) as file:
                for chunk in itertools.chain([first_chunk], chunks):
                    length += file.write(chunk)
                    if length >= file_bytes:
                        break
            yield pa.record_batch({"name": [name], "length": [length]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if (
                    filesystem.get_file_info(f"{root}/{name}").type
                    == fs.FileType.NotFound
                ):
                    filesystem.move(f"{root}/_{name}", f"{root}/{name}")
            yield batch

    manifest_schema = "name string, length bigint"
    staged_df = stored(df.mapInArrow(stage_files, manifest_schema))
    committed_df = stored(staged_df.mapInArrow(commit_files, manifest_schema))
    files.create(spark, f"{folder}/_SUCCESS", b"")
    return committed_df.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "length"
    )
