"""Tests for shard assignment with jump consistent hashing."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwork.llm.sharding import assign_shards, document_shards, jump_hash
from tests.expected.common import group_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, evaluate, collect_tuples


def reference_jump_hash(key, shards):
    shard, next_shard = -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    for shard_rows in group_rows(rows, lambda row: row["shard"]).values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_arbitrary_precision_reference(spark, shards):
    rng = random.Random(1)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    actual = evaluate(spark, keys, "bigint", lambda key: jump_hash(key, shards))
    assert actual == [reference_jump_hash(key, shards) for key in keys]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        jump_hash(F.lit(1), 0)


def test_adding_shard_moves_rows_only_to_new_shard(spark, sample):
    rows = collect_dicts(document_shards(spark, sample.path))
    encoded = [
        (row["doc_id"], (row["text"] or "").encode()) for row in sample["documents"]
    ]
    assert_same_rows(
        [tuple(row.values())[:4] for row in rows],
        [(doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in encoded],
    )
    assert_contiguous_slots(rows)
    moved = [row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]]
    assert set(moved) == {40} and len(moved) / len(rows) == pytest.approx(
        1 / 41, rel=0.5
    )


def test_edge_case_slots_are_independent_of_order_and_partitioning(
    spark, as_if_large, configure
):
    rows = [
        *((n, "text") for n in range(500)),
        (1, "text"),
        (None, None),
        (None, None),
        (-1, ""),
    ]
    sharded = collect_dicts(assign_shards(documents(spark, rows), 3))
    assert len(sharded) == len(rows)
    assert_contiguous_slots(sharded)
    configure({"spark.sql.shuffle.partitions": "7"})
    assert_same_rows(
        collect_dicts(assign_shards(documents(spark, rows[::-1]), 3)), sharded
    )


def test_hot_key_slot_assignment_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    sharded = assign_shards(
        documents(spark, [(n, "text") for n in range(2000)]), key="source"
    )
    rows = collect_dicts(sharded.withColumn("task", F.spark_partition_id()))
    assert_contiguous_slots(rows)
    assert len({row["shard"] for row in rows}) == 1
    assert max(Counter(row["task"] for row in rows).values()) < 700


@pytest.mark.parametrize(
    "crowd",
    [[(None, str(n)) for n in range(3000)], [(7, "copy")] * 3000],
    ids=["no ids", "one row repeated"],
)
def test_hot_id_slots_match_across_partition_counts(
    spark, as_if_large, configure, crowd
):
    docs = with_colliding_columns(
        documents(spark, [*crowd, *((n, "text") for n in range(3000))])
    )
    columns = ["doc_id", "text", "shard", "slot"]
    configure({"spark.sql.shuffle.partitions": "1"})
    single_partition_rows = collect_dicts(assign_shards(docs, 2).select(columns))
    assert_contiguous_slots(single_partition_rows)

    configure({"spark.sql.shuffle.partitions": "16"})
    sharded = assign_shards(docs, 2)
    rows = collect_dicts(sharded.select(*columns, F.spark_partition_id().alias("task")))
    assert max(Counter(row.pop("task") for row in rows).values()) < 1200
    assert_same_rows(rows, single_partition_rows)
    assert_colliding_columns_preserved(sharded)


def test_other_columns_pass_through(spark):
    docs = with_colliding_columns(documents(spark, [(1, "a")])).withColumn(
        "Slot", F.lit("old")
    )
    sharded = assign_shards(docs, 1)
    assert collect_tuples(sharded.select("shard", "slot")) == [(0, 0)]
    assert_colliding_columns_preserved(sharded)
    assert assign_shards(documents(spark, [])).isEmpty()
