"""Count item co-occurrences across lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.lookup import lookup
from shelfwork.scratch import Measured

ITEMS_PER_PIECE = 64


def _pieces(lists: DataFrame, frequent_items: Measured, chunk_size: int) -> DataFrame:
    """Drop rare items and split long lists into (left, right) chunk pairs for separate tasks."""
    exploded = lists.select(
        F.sha2(F.to_json("items"), 256).alias("list"),
        "copies",
        F.ceil(F.array_size("items") / chunk_size).alias("parts"),
        F.posexplode("items").alias("place", "item"),
    )
    chunks = (
        lookup(exploded, frequent_items, ["item"], "left_semi")
        .groupBy(
            "list",
            "copies",
            "parts",
            F.floor(F.col("place") / chunk_size).alias("part"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    left = chunks.select(
        "list",
        "copies",
        F.col("items").alias("left"),
        F.col("part").alias("left_part"),
        F.explode(F.sequence("part", F.col("parts") - 1)).alias("right_part"),
    )
    right = chunks.select(
        "list",
        F.col("items").alias("right"),
        F.col("part").alias("right_part"),
        F.explode(F.sequence(F.lit(0), "part")).alias("left_part"),
    )
    chunk_pairs = left.join(right.hint("merge"), ["list", "left_part", "right_part"])
    return chunk_pairs.select("copies", "left", "right")


def count_pairs(
    lists: DataFrame,
    frequent_items: Measured,
    min_support: int,
    chunk_size: int = ITEMS_PER_PIECE,
) -> DataFrame:
    """Return (a, b, together) for item pairs found in at least `min_support` lists, with a < b.

    `lists` has one row per distinct sorted `items` array, with its frequency in `copies`.
    `frequent_items` contains every `item` that occurs at least `min_support` times, since no other
    item can appear in the result. Pairs are generated from lists or chunks of at most `chunk_size`
    items and pre-aggregated before the shuffle, so frequent items and long lists don't cause skew.
    """
    is_short = F.array_size("items") <= chunk_size
    short_lists = lists.filter(is_short).select(
        "copies", F.col("items").alias("left"), F.col("items").alias("right")
    )
    return (
        short_lists.unionByName(
            _pieces(lists.filter(~is_short), frequent_items, chunk_size)
        )
        .select("copies", "right", F.explode("left").alias("a"))
        .select("copies", "a", F.explode("right").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= min_support)
    )
