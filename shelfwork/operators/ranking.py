"""Deduplication by key and top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.rows import row_hash

# For rank limits up to this threshold, Spark prunes each task's input before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_ROWS_PER_TASK = 1_000_000
_NUM_SALT_BUCKETS = 256


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest.

    This is an aggregation, so each task emits one row per key regardless of skew, and applying
    it to partial results gives the same rows as applying it once to the full input.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, with a 1-based `rank_col`.

    No task has to process a whole group: Spark applies the limit within each task before the
    shuffle. If that would still leave too many rows, groups are first ranked in salted buckets.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return input_df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= limit
        )

    conf = df.sparkSession.conf
    rows_after_pruning = limit * int(conf.get("spark.sql.shuffle.partitions"))
    if (
        limit > int(conf.get(_WINDOW_GROUP_LIMIT_CONF))
        or rows_after_pruning > _ROWS_PER_TASK
    ):
        salt = F.pmod(row_hash(df), F.lit(_NUM_SALT_BUCKETS))
        df = rank_and_limit(df, [*group_by, salt]).drop(rank_col)
    return rank_and_limit(df, group_by)
