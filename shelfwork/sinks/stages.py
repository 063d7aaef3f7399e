"""Parquet stages, and job directories that let a restarted job skip committed stages.

A directory is committed once it has Spark's `_SUCCESS` marker, which is written last. This module
never overwrites or deletes data: partial output from an interrupted write is renamed instead.

Invalid rows are flagged with `build_quarantine_column`. A stage with that column is written in a
single pass as two partitions, `rows=accepted` and `rows=quarantined`.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork import files

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
# Write the `_SUCCESS` marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SPLIT, _ACCEPTED, _QUARANTINED = "rows", "accepted", "quarantined"
_PART_DIR_FORMAT = "part={:09d}"


def build_quarantine_column(reason: Column, raw: Column | str) -> Column:
    """Build the (reason, raw) struct that quarantines a row. It is null where `reason` is null."""
    raw_text = F.col(raw) if isinstance(raw, str) else raw
    details = F.struct(reason.alias("reason"), raw_text.alias("raw"))
    return F.when(reason.isNotNull(), details).alias(QUARANTINE)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows not flagged for quarantine, without the quarantine column."""
    return df.filter(F.col(QUARANTINE).isNull()).drop(QUARANTINE)


def filter_quarantined(df: DataFrame) -> DataFrame:
    """Return the rows flagged for quarantine."""
    return df.filter(F.col(QUARANTINE).isNotNull())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed subdirectories of `parent`."""
    return [
        marker.partition("/")[0]
        for marker in files.glob_relative_paths(spark, parent, "*/_SUCCESS")
    ]


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call `write(path)` unless the directory is already committed."""
    if is_committed(spark, path):
        log.info("%s is already finished", path)
        return
    if files.exists(spark, path):
        parent, _, name = path.rpartition("/")
        # Spark's readers skip names that start with an underscore and have no equals sign.
        backup_path = (
            f"{parent}/_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex}"
        )
        log.warning("keeping the unfinished %s as %s", path, backup_path)
        files.rename(spark, path, backup_path)
    write(path)


def write_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> int:
    """Write a stage and return the accepted row count. Fail if it exists, unless appending."""
    is_invalid = F.lit(False)
    if QUARANTINE in df.columns:
        is_invalid = F.col(QUARANTINE).isNotNull()
        df = df.withColumn(
            _SPLIT, F.when(is_invalid, _QUARANTINED).otherwise(_ACCEPTED)
        )
        partition_by = [_SPLIT, *partition_by]

    counts = Observation()
    observed = df.observe(
        counts, F.count("*").alias("all"), F.count_if(is_invalid).alias("aside")
    )
    writer = observed.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by)
    writer.parquet(path, mode="append" if append else "errorifexists")
    total = counts.get["all"]
    quarantined = counts.get["aside"]
    if partition_by and total == 0:
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        partition_dir = "/".join(f"{name}={_ACCEPTED}" for name in partition_by)
        df.drop(*partition_by).limit(0).write.parquet(
            f"{path}/{partition_dir}", mode="append"
        )
    log.info(
        "wrote %d rows to %s and quarantined %d", total - quarantined, path, quarantined
    )
    return total - quarantined


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    if QUARANTINE in schema.names:
        schema = StructType(list(schema)).add(_SPLIT, "string")
    return spark.read.schema(schema).parquet(path)


def read_stage(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the accepted rows of a stage, or all rows of any other Parquet table."""
    df = _read_parquet(spark, path, schema)
    if not {QUARANTINE, _SPLIT} <= set(df.columns):
        return df
    return df.filter(F.col(_SPLIT) == _ACCEPTED).drop(QUARANTINE, _SPLIT)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined rows of a stage, with their `reason` and `raw` text."""
    df = spark.read.parquet(path).filter(F.col(_SPLIT) == _QUARANTINED)
    return df.select("*", f"{QUARANTINE}.*").drop(QUARANTINE, _SPLIT)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a new stage and read its accepted rows back."""
    write_stage(df, path)
    return read_stage(df.sparkSession, path, df.schema)


def write_and_read_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a new stage and read all its rows back, including quarantined rows."""
    write_stage(df, path)
    return _read_parquet(df.sparkSession, path, df.schema).drop(QUARANTINE, _SPLIT)


def read_stages(
    spark: SparkSession, parent: str, names: Iterable[str], schema: str
) -> DataFrame:
    """Read the accepted rows of the named stages, or an empty DataFrame if there are none."""
    partitions = set(
        files.glob_relative_paths(
            spark, parent, f"*/{_SPLIT}={{{_ACCEPTED},{_QUARANTINED}}}"
        )
    )
    paths = []
    for name in names:
        if f"{name}/{_SPLIT}={_ACCEPTED}" in partitions:
            paths.append(f"{parent}/{name}/{_SPLIT}={_ACCEPTED}")
        elif f"{name}/{_SPLIT}={_QUARANTINED}" not in partitions:
            paths.append(f"{parent}/{name}")
    # Recursive lookup stops Spark from inferring partition columns from directory names.
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class JobFolder:
    """A job's output directory of named stages.

    An existing directory is an error unless `resume` is set to continue an earlier run of the same
    job. If both runs provide a `description` of their input and settings, the descriptions must
    match, so that stages built with different configurations are never mixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resume: bool = False,
        description: str | None = None,
    ):
        if not resume and files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; resume the job or choose another folder"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        if description is not None:
            self._claim(description)

    def _claim(self, description: str) -> None:
        metadata_path = self / "_job.txt"
        if not files.exists(self.spark, metadata_path):
            files.create(self.spark, metadata_path, description.encode())
        elif (
            existing := files.head(self.spark, metadata_path, 1 << 24).decode()
        ) != description:
            raise FileExistsError(f"{self.path} belongs to another job: {existing}")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's accepted rows, calling `build` only if the stage is not committed."""
        schema = None

        def build_and_write(path: str) -> None:
            nonlocal schema
            df = build()
            write_stage(df, path)
            schema = df.schema

        write_once(self.spark, self / name, build_and_write)
        return read_stage(self.spark, self / name, schema)


class AppendOnlyTable:
    """An append-only table of numbered parts, each visible to readers only once committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def parts(self) -> list[int]:
        """Return the committed part numbers."""
        names = list_committed_dirs(self.spark, self.path)
        return [int(name.removeprefix("part=")) for name in names]

    def part_path(self, part_number: int) -> str:
        """Return the stage path for a part."""
        return f"{self.path}/{_PART_DIR_FORMAT.format(part_number)}"

    def append(self, df: DataFrame, part_number: int | None = None) -> None:
        """Write `df` as the next part, or as `part_number` unless that part is committed."""
        if part_number is None:
            part_number = max(self.parts(), default=0) + 1
        path = self.part_path(part_number)
        write_once(
            self.spark, path, lambda target: write_stage(df, target, self.partition_by)
        )

    def read(self, part_number: int | None = None) -> DataFrame:
        """Read the accepted rows of one part, or of all committed parts by default."""
        part_numbers = self.parts() if part_number is None else [part_number]
        return read_stages(
            self.spark,
            self.path,
            map(_PART_DIR_FORMAT.format, part_numbers),
            self.schema,
        )
