"""File utilities built on the session's Hadoop FileSystem API (local, HDFS, object stores)."""

import re

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Unlike `inputFiles`, this leaves the paths in the JVM."""
    return len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files. Makes one request per file."""
    spark = df.sparkSession
    fs_paths = (
        get_fs_and_path(spark, spark._jvm.java.net.URI(uri)) for uri in df.inputFiles()
    )
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)


def glob_relative_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to `directory`, or an empty list if it does not exist."""
    fs, glob_path = get_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory) + f"/{pattern}"
    )
    # Join the paths in the JVM to avoid one Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(glob_path)
    )
    if paths is None:
        return []
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
    )


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    return glob_relative_paths(spark, directory, "*")


def head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` bytes of a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
