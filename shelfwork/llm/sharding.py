"""Shard rows with jump consistent hashing, using only native Spark expressions.

A row's shard depends only on its key and the shard count, so there is no hash ring to store. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard (Lamping and Veach, "A
fast, minimal memory, consistent hash algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.llm.columns import pack_row, unpack_row
from shelfwork.operators.rows import row_hash
from shelfwork.operators.sequences import build_sequences
from shelfwork.scratch import materialize_with_metrics, stored
from shelfwork.sources.tables import read_table

DEFAULT_NUM_SHARDS = 40

_LANE_KEYS = ["shard", "lane"]
# A lane (a hash range within a shard) with at most this many rows is not worth splitting.
_MIN_LANE_CAPACITY = 1000
# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_BITS_MASK = (1 << 32) - 1
# A key takes about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step, using 32-bit halves because multiplication overflow is an error."""
    # Borrowing from the high half makes the low half negative and small enough to avoid overflow.
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = (_LCG_MULTIPLIER & _LOW_BITS_MASK) - (1 << 32)
    product = low * mult_low + 1
    high_sum = (
        (high * mult_low).bitwiseAND(_LOW_BITS_MASK)
        + low * mult_high
        + F.shiftright(product, 32)
    )
    return high_sum.bitwiseAND(_LOW_BITS_MASK), product.bitwiseAND(_LOW_BITS_MASK)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a bigint key, matching the published algorithm bit for bit."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("ahead"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        next_shard = F.floor(
            (state["ahead"] + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
        )
        next_state = make_state(high, low, state["ahead"], next_shard)
        return F.when(state["ahead"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_BITS_MASK), zero, zero
    )
    initial = initial.cast("struct<high:bigint,low:bigint,shard:bigint,ahead:bigint>")
    jumps = F.array_repeat(zero, min(num_shards, _MAX_JUMPS))
    return F.aggregate(jumps, initial, jump)["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard of a key of any type. Keys equal as strings share a shard, as do nulls."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def _assign_slots_by_lane(sharded: DataFrame, lane_offsets: DataFrame) -> DataFrame:
    """Assign each row's `slot`, processing each lane in a single task."""
    row_number = F.row_number().over(Window.partitionBy(*_LANE_KEYS).orderBy("order"))
    numbered = sharded.withColumn("place", row_number).join(
        lane_offsets, _LANE_KEYS, "left"
    )
    return numbered.select(
        "row", "shard", (F.col("first") + F.col("place") - 1).alias("slot")
    )


def _assign_slots_by_slice(sharded: DataFrame) -> DataFrame:
    """Assign slots, slicing each lane across tasks. Rows must include their lane's `first` slot."""
    # A materialized unique id lets slice boundaries fall between ties and is stable across retries.
    with_ids = stored(sharded.withColumn("serial", F.monotonically_increasing_id()))
    numbered = build_sequences(
        with_ids, _LANE_KEYS, ["order", "serial"]
    ).with_running_total("place", F.lit(1))
    slot = F.col("first") + F.col("place") - 1
    return numbered.rows().select("row", "shard", slot.alias("slot"))


def assign_shards(
    docs: DataFrame, num_shards: int = DEFAULT_NUM_SHARDS, key: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from the `key` column, and `slot`, a contiguous zero-based index in it.

    Slots are ordered by a hash of `doc_id`, so each shard is in pseudorandom order and the rows
    that stay in it keep their relative order when shards are added. Rows with the same id, or a
    null id, get adjacent slots ordered by row hash. Null, empty and long texts get no special
    handling. Existing `shard` and `slot` columns are overwritten, and empty input returns an empty
    DataFrame.

    To avoid numbering a whole shard in one task, shards are split into hash ranges called lanes,
    each offset by the row count of the preceding lanes. A lane skewed by a hot id is split further,
    without affecting the slots. `docs` is read more than once and must be deterministic.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_hash = F.xxhash64(F.lit("slot"), "doc_id")
    sharded = pack_row(
        docs,
        shard=shard_for_key(F.col(key), num_shards),
        lane=F.shiftright(F.shiftright(slot_hash, 32) * num_partitions, 32),
        order=F.struct(
            slot_hash.alias("draw"), "doc_id", row_hash(docs).alias("content")
        ),
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    lanes = materialize_with_metrics(
        sharded.groupBy(_LANE_KEYS).count().withColumn("first", lane_offset),
        total=F.sum("count"),
        fullest=F.max("count"),
    )
    skew_threshold = max(
        2 * (lanes.metrics["total"] or 0) // num_partitions, _MIN_LANE_CAPACITY
    )
    if (lanes.metrics["fullest"] or 0) <= skew_threshold:
        return unpack_row(_assign_slots_by_lane(sharded, lanes.table), "shard", "slot")

    # Safe to broadcast: each holds over two partitions' worth of rows, so they are fewer than the
    # partitions.
    skewed_lanes = F.broadcast(lanes.table.filter(F.col("count") > skew_threshold))
    numbered = _assign_slots_by_lane(
        sharded.join(skewed_lanes, _LANE_KEYS, "left_anti"), lanes.table
    )
    return unpack_row(
        numbered.union(_assign_slots_by_slice(sharded.join(skewed_lanes, _LANE_KEYS))),
        "shard",
        "slot",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard if one more were added."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16).alias(
                "size"
            ),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.lit("key").alias("law"),
        )
    ).withColumn("grown_shard", shard_for_key(F.col("doc_id"), DEFAULT_NUM_SHARDS + 1))
