"""Skew-tolerant window operations over each key's ordered rows.

To avoid sending all of a key's rows to one task, `build_sequences` range-partitions the table into
buckets of similar size. Windows run per key and bucket, and one summary row per bucket carries
state forward to the key's next bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwork.operators.lookup import lookup
from shelfwork.scratch import Measured, checkpoint, materialize_with_metrics

_RANGE_BUCKET_COL = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped into one sequence per value of the non-null `keys`, sorted by `order`.

    For keys that span range buckets, `handovers` maps each (key, bucket) to the key's next bucket.
    Only one key can span each boundary, so it has at most one row per bucket.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    handovers: Measured

    def with_previous(self, name: str, value: Column) -> "Sequences":
        """Add the previous row's `value` as the column `name`; null for a key's first row."""
        carried_df = self._carried(
            F.max_by(value, F.struct(*self.order)), F.col("_summary")
        )
        is_first_in_bucket = F.row_number().over(self._inside) == 1
        previous = F.when(is_first_in_bucket, F.col("_carry")).otherwise(
            F.lag(value).over(self._inside)
        )
        return replace(self, table=carried_df.withColumn(name, previous).drop("_carry"))

    def with_running_total(self, name: str, value: Column) -> "Sequences":
        """Add the cumulative sum of `value`, including the current row, as the column `name`."""
        cross_bucket_window = Window.partitionBy(*self.keys).orderBy(_RANGE_BUCKET_COL)
        carried_df = self._carried(
            F.sum(value), F.sum("_summary").over(cross_bucket_window)
        )
        running_window = self._inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.coalesce("_carry", F.lit(0)) + F.sum(value).over(running_window)
        return replace(self, table=carried_df.withColumn(name, total).drop("_carry"))

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal bucket column."""
        return self.table.drop(_RANGE_BUCKET_COL)

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _RANGE_BUCKET_COL).orderBy(*self.order)

    def _carried(self, summary_expr: Column, carry_expr: Column) -> DataFrame:
        """Add a `_carry` column with the state carried forward from the key's earlier buckets."""
        join_keys = [*self.keys, _RANGE_BUCKET_COL]
        state_df = (
            lookup(self.table, self.handovers, join_keys)
            .groupBy(*self.keys, F.col("_next").alias(_RANGE_BUCKET_COL))
            .agg(summary_expr.alias("_summary"))
            .select(*join_keys, carry_expr.alias("_carry"))
        )
        if self.handovers.rows == 0:
            null_carry = F.lit(None).cast(state_df.schema["_carry"].dataType)
            return self.table.withColumn("_carry", null_carry)
        return lookup(self.table, state_df, join_keys, "left")


def build_sequences(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Sequences:
    """Range-partition `df` for per-key windows. It is read twice, once to sample the boundaries."""
    bucketed_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_BUCKET_COL, F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to keep the bucket assignments stable.
    table = checkpoint(bucketed_df)
    # Only a bucket's first and last keys can also appear in another bucket.
    key = F.struct(*keys, _RANGE_BUCKET_COL)
    boundary_keys = table.groupBy(_RANGE_BUCKET_COL).agg(
        F.array(F.min(key), F.max(key)).alias("outer")
    )
    transitions = boundary_keys.select(F.inline(F.array_distinct("outer"))).withColumn(
        "_next",
        F.lead(_RANGE_BUCKET_COL).over(
            Window.partitionBy(*keys).orderBy(_RANGE_BUCKET_COL)
        ),
    )
    return Sequences(
        table,
        tuple(keys),
        tuple(order_by),
        materialize_with_metrics(transitions.dropna()),
    )
