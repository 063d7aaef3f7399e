"""Exact top-k set overlap search without an all-pairs comparison.

For each seeker (query set), find the offers (candidate sets) that share the most items with it.

Small sets are joined on their subsets. An offer in a seeker's top k is also among the k highest
`offer` values that contain all the items the two share, since each of those overlaps at least as
much. A seeker therefore needs only the top k offers per subset, however many contain that subset.

Larger sets have too many subsets, so they use an inverted index with pruning. Items are ordered
rarest first. If a pair's rarest shared item is i, its overlap is bounded by either side's suffix
length from i onward (`seeker_left`, `offer_left`). Posting lists are therefore keyed by item and
suffix length, sorted by descending `offer`, and scanned in blocks of increasing size. A seeker
stops scanning a list once the next block's upper bound cannot beat its current k-th best match.
Frequent items sort last in every set, so they have the lowest bounds and are pruned first. Seekers
with identical items are deduplicated, and only the top k offers with identical items are kept.

If all posting lists are short, a full scan is cheaper than either strategy and still linear.
"""

import functools
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.sequences import build_sequences
from shelfwork.scratch import Measured, materialize_with_metrics, stored

# Keep the first block small because it is scanned before there is a threshold to prune against.
_FIRST_BLOCK_SIZE = 2
_BLOCK_GROWTH_FACTOR = 8
_ROWS_PER_TILE = 1024
_POSTING_LIST_KEYS = ["item", "offer_left"]


@dataclass(frozen=True)
class OverlapResult:
    """The `best` matches as (seeker, offer, shared, rank) and the number of pairs `compared`."""

    best: DataFrame
    compared: int


def _fingerprint_item_sets(seekers: DataFrame) -> DataFrame:
    """Return each seeker's item count and 128-bit item fingerprint as the struct column `set`."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), "item")).alias(salt) for salt in "ab")
    fingerprint = F.struct(F.count("*").alias("size"), *hashes)
    return seekers.groupBy("seeker").agg(fingerprint.alias("set"))


def _build_posting_lists(offers: DataFrame, count: int) -> DataFrame:
    """Build one posting per (offer, item), with the offer `size` and its `block` and `tile`."""
    rarest_first = F.sort_array(
        F.collect_list(F.struct("commonness", "item")), asc=False
    )["item"]
    offer_sets = offers.groupBy("offer").agg(rarest_first.alias("items"))
    postings = stored(
        top_per_group(offer_sets, ["items"], [F.desc("offer")], count)
        .select(
            "offer",
            F.size("items").alias("size"),
            F.posexplode("items").alias("pos", "item"),
        )
        .select(
            "offer", "size", "item", (F.col("size") - F.col("pos")).alias("offer_left")
        )
    )
    numbered = (
        build_sequences(postings, _POSTING_LIST_KEYS, ["offer"])
        .with_running_total("so_far", F.lit(1))
        .rows()
    )
    offset = F.col("count") - F.col("so_far")
    return lookup(
        numbered, postings.groupBy(*_POSTING_LIST_KEYS).count(), _POSTING_LIST_KEYS
    ).select(
        *postings.columns,
        F.floor(
            F.log(
                float(_BLOCK_GROWTH_FACTOR),
                1 + offset * (_BLOCK_GROWTH_FACTOR - 1) / _FIRST_BLOCK_SIZE,
            )
        ).alias("block"),
        F.floor(offset / _ROWS_PER_TILE).alias("tile"),
    )


def _may_enter_top_k(offer_col: str) -> Column:
    max_overlap = F.least("seeker_left", "offer_left")
    upper_bound = F.struct(max_overlap.alias("shared"), F.col(offer_col).alias("offer"))
    return F.isnull("last") | (upper_bound > F.col("last"))


def _count_shared_items(
    pairs: DataFrame, seeker_items: Measured, offer_items: Measured
) -> DataFrame:
    """Count each pair's shared items by looking up the smaller set's items in the larger set."""
    offer_is_smaller = F.col("size") <= F.col("set.size")
    offer_probes = lookup(pairs.filter(offer_is_smaller), offer_items, ["offer"])
    seeker_probes = lookup(
        pairs.filter(~offer_is_smaller), seeker_items, ["set"]
    ).select(offer_probes.columns)
    return (
        lookup(offer_probes, seeker_items, ["set", "item"], "left_semi")
        .unionByName(lookup(seeker_probes, offer_items, ["offer", "item"], "left_semi"))
        .groupBy("set", "offer")
        .agg(F.count("*").alias("shared"))
    )


def _rank_overlaps(overlaps: DataFrame, seeker_col: str, count: int) -> DataFrame:
    return top_per_group(
        overlaps, [seeker_col], [F.desc("shared"), F.desc("offer")], count
    )


def _search_with_pruning(
    seekers: DataFrame, offers: DataFrame, count: int
) -> OverlapResult:
    """Scan and prune posting lists block by block. Both inputs need the item's `commonness`."""
    fingerprints = materialize_with_metrics(_fingerprint_item_sets(seekers))
    deduplicated = lookup(seekers, fingerprints, ["seeker"]).drop("seeker").distinct()
    ordered = build_sequences(deduplicated, ["set"], ["commonness", "item"])
    seeker_items = materialize_with_metrics(
        ordered.with_running_total("seeker_left", F.lit(1)).rows()
    )

    postings = materialize_with_metrics(
        _build_posting_lists(offers, count), last_block=F.max("block")
    )
    offer_items = postings.renamed(offer="offer", item="item")
    empty_pairs = seeker_items.table.join(offer_items.table, "item").limit(0)
    top_k = empty_pairs.select("set", "offer", F.lit(0).alias("shared"))
    num_compared = 0
    for block_index in range(postings.metrics["last_block"] + 1):
        block = postings.table.filter(F.col("block") == block_index)
        tiles = block.groupBy(*_POSTING_LIST_KEYS, "tile").agg(
            F.max("offer").alias("head")
        )
        kth_best = F.when(
            F.count("*") == count, F.min(F.struct("shared", "offer"))
        ).alias("last")
        probes = (
            seeker_items.table.join(top_k.groupBy("set").agg(kth_best), "set", "left")
            .transform(lookup, tiles, ["item"])
            .filter(_may_enter_top_k("head"))
        )
        pairs = materialize_with_metrics(
            lookup(probes, block, [*_POSTING_LIST_KEYS, "tile"])
            .filter(_may_enter_top_k("offer"))
            .select("set", "offer", "size")
            .distinct()
        )
        # Upper bounds never increase, so later blocks cannot produce candidates either.
        if not pairs.rows:
            break
        num_compared += pairs.rows
        overlaps = top_k.unionByName(
            _count_shared_items(pairs.table, seeker_items, offer_items)
        ).distinct()
        top_k = materialize_with_metrics(
            _rank_overlaps(overlaps, "set", count).drop("rank")
        ).table

    ranked = lookup(fingerprints.table, _rank_overlaps(top_k, "set", count), ["set"])
    return OverlapResult(
        ranked.select("seeker", "offer", "shared", "rank"), num_compared
    )


def _find_common_items(seekers: DataFrame, offers: DataFrame) -> Measured:
    """Return the items present in both inputs, with total `pairs` and `holders` as metrics."""
    combined = seekers.select("item", F.lit(1).alias("seeks")).union(
        offers.select("item", F.lit(0))
    )
    num_seekers = F.sum("seeks")
    num_offers = F.count("*") - F.sum("seeks")
    # Negate the frequency so that a running count ordered by `commonness` gives the suffix length.
    item_stats = combined.groupBy("item").agg(
        (-num_offers).alias("commonness"),
        (num_seekers.cast("double") * num_offers).alias("pairs"),
        F.count("*").alias("holders"),
    )
    return materialize_with_metrics(
        item_stats.filter("pairs > 0"), pairs=F.sum("pairs"), holders=F.sum("holders")
    )


def _lists_are_short(items: Measured, pairs_per_row: int) -> bool:
    return (
        not items.rows
        or items.metrics["pairs"] <= pairs_per_row * items.metrics["holders"]
    )


def _search_posting_lists(
    seekers: DataFrame,
    offers: DataFrame,
    items: Measured,
    count: int,
    pairs_per_row: int,
) -> OverlapResult:
    """Scan the posting lists for `_find_common_items`: in full if short, otherwise with pruning."""
    if _lists_are_short(items, pairs_per_row):
        joined = lookup(offers, seekers, ["item"])
        overlaps = joined.groupBy("seeker", "offer").agg(F.count("*").alias("shared"))
        return OverlapResult(
            _rank_overlaps(overlaps, "seeker", count), int(items.metrics["pairs"] or 0)
        )
    commonness = items.renamed(item="item", commonness="commonness")
    return _search_with_pruning(
        *(lookup(df, commonness, ["item"]) for df in (seekers, offers)), count
    )


def _collect_sorted_items(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _explode_subsets(item_sets: DataFrame, max_size: int) -> DataFrame:
    """Explode `items` into one row per `subset` of 1 to `max_size` items, preserving item order."""
    bitmasks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 1)
    subset = F.filter("items", lambda _, index: F.getbit("choice", index) == 1)
    return (
        item_sets.withColumn("choice", F.explode(bitmasks))
        .filter(F.bit_count("choice") <= max_size)
        .withColumn("subset", subset)
        .drop("items", "choice")
    )


def _search_by_subsets(
    seekers: DataFrame, offer_sets: DataFrame, count: int
) -> OverlapResult:
    """Match each seeker to the `count` highest `offer` values for each subset of its items."""
    seeker_sets = materialize_with_metrics(
        _collect_sorted_items(seekers, "seeker"), longest=F.max(F.size("items"))
    )
    max_size = seeker_sets.metrics["longest"] or 0
    seeker_subsets = _explode_subsets(seeker_sets.table, max_size)
    offer_subsets = _explode_subsets(offer_sets, max_size)
    top_offers = top_per_group(
        offer_subsets, ["subset"], [F.desc("offer")], count
    ).drop("rank")
    candidates = materialize_with_metrics(
        top_offers.join(seeker_subsets.groupBy("subset").count(), "subset"),
        pairs=F.sum("count"),
    )
    # This can undercount the overlap, but only for offers already outranked by `count` others.
    overlaps = (
        lookup(seeker_subsets, candidates, ["subset"])
        .groupBy("seeker", "offer")
        .agg(F.max(F.size("subset")).cast("bigint").alias("shared"))
    )
    return OverlapResult(
        _rank_overlaps(overlaps, "seeker", count), candidates.metrics["pairs"] or 0
    )


def _search_by_set_size(
    seekers: DataFrame, offers: DataFrame, count: int, pairs_per_row: int
) -> list[OverlapResult]:
    """Cover each pair once, using subsets if both sets are small and posting lists otherwise."""
    # A set is large once its number of subsets exceeds the budget of `pairs_per_row` per item.
    size_threshold = next(
        size for size in itertools.count(1) if 2**size - 1 > pairs_per_row * size
    )
    offer_is_large = F.size("items") >= size_threshold
    offer_sets = materialize_with_metrics(
        _collect_sorted_items(offers, "offer"), large=F.count_if(offer_is_large)
    )
    large_seekers = materialize_with_metrics(
        seekers.groupBy("seeker").count().filter(F.col("count") >= size_threshold)
    )

    small_seekers, posting_list_inputs = seekers, []
    if large_seekers.rows:
        small_seekers = lookup(seekers, large_seekers, ["seeker"], "left_anti")
        posting_list_inputs.append(
            (lookup(seekers, large_seekers, ["seeker"], "left_semi"), offers)
        )
    if offer_sets.metrics["large"]:
        large_offers = offer_sets.table.filter(offer_is_large)
        posting_list_inputs.append(
            (
                small_seekers,
                large_offers.select("offer", F.explode("items").alias("item")),
            )
        )
    return [
        _search_by_subsets(
            small_seekers, offer_sets.table.filter(~offer_is_large), count
        ),
        *(
            _search_posting_lists(
                *inputs, _find_common_items(*inputs), count, pairs_per_row
            )
            for inputs in posting_list_inputs
        ),
    ]


def find_top_overlaps(
    seekers: DataFrame, offers: DataFrame, count: int, pairs_per_row: int = 32
) -> OverlapResult:
    """Find each seeker's top `count` offers by shared item count. Ties go to the higher `offer`.

    `seekers` contains distinct (seeker, item) rows and `offers` distinct (offer, item) rows; both
    are scanned several times. An offer may be a struct, and its items must fit in one row. Full
    posting list scans and subset enumeration are used when they produce at most `pairs_per_row`
    rows per input row. The choice of strategy does not affect the matches.
    """
    items = _find_common_items(seekers, offers)
    if _lists_are_short(items, pairs_per_row):
        return _search_posting_lists(seekers, offers, items, count, pairs_per_row)
    inputs = (
        lookup(df.dropna(), items, ["item"], "left_semi") for df in (seekers, offers)
    )
    results = _search_by_set_size(*map(stored, inputs), count, pairs_per_row)
    overlaps = functools.reduce(
        DataFrame.unionByName, (result.best.drop("rank") for result in results)
    )
    return OverlapResult(
        _rank_overlaps(overlaps, "seeker", count),
        sum(result.compared for result in results),
    )
