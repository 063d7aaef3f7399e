"""Test helpers for reading sample tables and comparing results."""

import functools
import math
import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.sources.tables import SCHEMAS


class Tables:
    """A directory of Parquet tables, each readable by name as a list of dicts."""

    def __init__(self, path: Path):
        self.path = str(path)

    def __getitem__(self, name: str) -> list[dict]:
        return _read(f"{self.path}/{name}.parquet")


@functools.cache
def _read(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(rows: Iterable[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return values(collect_dicts(df))


def _repr_without_floats(value) -> str:
    """Return a canonical string for a value, with floats replaced by a placeholder."""
    if isinstance(value, dict):
        return _repr_without_floats(sorted(value.items()))
    if isinstance(value, list | tuple):
        return f"[{', '.join(map(_repr_without_floats, value))}]"
    if isinstance(value, datetime):
        return str(value.timestamp())
    return "float" if isinstance(value, float) else repr(value)


def _extract_floats(value) -> list[float]:
    if isinstance(value, dict):
        return _extract_floats(sorted(value.items()))
    if isinstance(value, list | tuple):
        return [number for item in value for number in _extract_floats(item)]
    return [value] if isinstance(value, float) else []


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            (_repr_without_floats(row), _extract_floats(row))
            for row in (collect_tuples(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    for (actual_repr, actual_floats), (expected_repr, expected_floats) in zip(
        actual_rows, expected_rows, strict=False
    ):
        assert actual_repr == expected_repr
        for actual_float, expected_float in zip(
            actual_floats, expected_floats, strict=True
        ):
            assert math.isclose(
                actual_float, expected_float, rel_tol=1e-9, abs_tol=1e-12
            ), actual_repr
    assert len(actual_rows) == len(expected_rows)


def evaluate(spark: SparkSession, values: list, data_type: str, column_fn) -> list:
    """Apply a column function to values of the given Spark type, preserving input order."""
    df = table(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(collect_tuples(df.select("place", column_fn(F.col("value")))))
    ]


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows; `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def shuffled_columns(plans: str) -> list[str]:
    """Return the input column names of every shuffle Exchange in formatted query plans."""
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plans, re.MULTILINE)
    return re.findall(r"(\w+)#", " ".join(inputs))


def inject_failure(df: DataFrame) -> DataFrame:
    """Simulate an interrupted job with a same-schema DataFrame that fails on any action."""
    return df.where(F.raise_error(F.lit("made-up failure")).isNull())
