"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.rows import repartition_if_small
from shelfwork.sources.tables import read_table

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def document_key() -> Column:
    """Build a compact join key that identifies a document even if IDs are null or duplicated.

    The key is never null and sorts by ID, with null IDs last.
    """
    # Make the fields nullable to match materialized keys, or joins would cast and shuffle again.
    is_id_null = F.nullif(F.isnull("doc_id"), F.lit(None))
    text_hash = F.nullif(F.xxhash64("text"), F.lit(None))
    return F.struct(is_id_null.alias("unnamed"), "doc_id", text_hash.alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions; add `extra_columns`."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns nested by `pack_row`; `added_columns` replace any with the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns
    )
