"""Skew-tolerant many-to-one joins that don't rely on Spark's size estimates.

They join `rows`, whose join keys may be heavily skewed, to a `table` with few rows per key. `how`
is `inner`, `left`, `left_semi` or `left_anti`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.rows import row_hash
from shelfwork.scratch import Measured, materialize_with_metrics


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _find_skewed_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and number of salt buckets for each skewed key.

    A key is skewed if it has more than half the rows of an average shuffle partition, so the
    number of skewed keys is at most twice the number of shuffle partitions.
    """
    target_buckets = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_rows"))
    num_salts = F.ceil(
        F.col("_rows") * target_buckets / key_counts.agg(F.sum("_rows")).scalar()
    )
    return key_counts.select("_key", num_salts.alias("_parts")).filter(
        F.col("_parts") > 1
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting the skewed keys of `rows` with a row hash.

    Only `table` rows with those keys are replicated. Detecting skew takes an extra scan of `rows`.
    """
    # Equal join keys only produce the same hash if they have the same type on both sides.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in on))
    skewed_keys = materialize_with_metrics(_find_skewed_keys(rows, key_hash))
    # The merge hints stop Spark from broadcasting a large table whose files compress well.
    if skewed_keys.rows == 0:
        return rows.join(table.hint("merge"), list(on), how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key", key_hash)
        return hashed.join(F.broadcast(skewed_keys.table), "_key", "left").drop("_key")

    num_salts = F.coalesce("_parts", F.lit(1))
    salted = add_salt_counts(rows).withColumn(
        "_salt", F.pmod(row_hash(rows), num_salts)
    )
    replicated = add_salt_counts(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.join(replicated.drop("_parts").hint("merge"), [*on, "_salt"], how)
    return joined.drop("_parts", "_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    unique_keys: bool = False,
) -> DataFrame:
    """Broadcast join `table` if its measured size is within the threshold, else use `salted_join`.

    An unmeasured table is first materialized in the shared directory to get its size. Set
    `unique_keys` if the join keys of `rows` are unique, to skip salting and scan `rows` only once.
    """
    measured = table if isinstance(table, Measured) else materialize_with_metrics(table)
    if measured.bytes <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(measured.table), list(on), how)
    if unique_keys:
        return rows.join(measured.table.hint("merge"), list(on), how)
    return salted_join(rows, measured.table, on, how)
