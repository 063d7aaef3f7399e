"""Test the generic operators against brute force, covering skewed data and large-table paths."""

import heapq
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.operators.chains import find_chain_ends, compute_chain_positions
from shelfwork.operators.components import connected_components
from shelfwork.operators.cooccurrence import count_pairs
from shelfwork.operators.lookup import lookup
from shelfwork.operators.neighbours import nearest_neighbours
from shelfwork.operators.overlap import find_top_overlaps
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.rows import split_into_batches
from shelfwork.operators.sequences import build_sequences
from shelfwork.plans.search.discovery import build_reading_lists
from shelfwork.scratch import materialize_with_metrics
from tests.expected.common import group_rows
from tests.expected.topics import neighbour_recall
from tests.samples import at
from tests.support import assert_same_rows, table, collect_tuples


def largest_task_share(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    keys = [7] * 300 + [None] * 200 + [9999] * 200 + list(range(300))
    df = table(spark, "row int, key bigint", enumerate(keys))
    lookup_df = table(
        spark,
        "key int, name string",
        [(7, "again"), *((n, str(n)) for n in range(200))],
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_spreads_skewed_key_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(15_000)))
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), F.hash("id").alias("name")
    )
    assert largest_task_share(lookup(df, lookup_df, ["key"])) < 0.15


def test_top_per_group_above_window_group_limit_threshold(spark, configure):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    df = table(
        spark, "key string, value int", [(None if n % 9 else "a", n) for n in range(99)]
    )
    assert_same_rows(
        top_per_group(df, ["key"], [F.desc("value")], 3),
        [
            (None, 98, 1),
            (None, 97, 2),
            (None, 96, 3),
            ("a", 90, 1),
            ("a", 81, 2),
            ("a", 72, 3),
        ],
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_batches_contain_each_row_exactly_once(spark, batches):
    df = table(spark, "id bigint", [(n // 3,) for n in range(-30, 30)])
    batch_rows = [
        collect_tuples(batch_df) for batch_df in split_into_batches(df, "id", batches)
    ]
    assert len(batch_rows) == batches and all(batch_rows)
    assert_same_rows([row for batch in batch_rows for row in batch], df)


def test_lag_and_running_total_span_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = random.Random(1)
    rows = [(rng.choice("hhhhhabc"), n, rng.choice([None, 1, 5])) for n in range(400)]
    expected = []
    for sequence in group_rows(rows, lambda row: row[0]).values():
        previous, total = None, 0
        for key, time, value in sequence:
            total += value or 0
            expected.append((key, time, value, previous, total))
            previous = value
    sequences = build_sequences(
        table(spark, "key string, time int, value int", rows), ["key"], ["time"]
    )
    assert largest_task_share(sequences.table) < 0.2
    result = sequences.with_previous("previous", F.col("value"))
    assert_same_rows(
        result.with_running_total("total", F.zeroifnull("value")).rows(), expected
    )


def traverse_chain(links, start):
    """Return the 1-based positions of nodes visited from `start`, and the last node's successor."""
    path, node = {}, start
    while node in links and node not in path:
        path[node] = len(path) + 1
        node = links[node]
    return path, node


def test_chain_ends(spark):
    rng = random.Random(2)
    links = {n: rng.randrange(520) for n in range(500)}
    links |= {n: n + 1 for n in range(1000, 1300)} | {
        2000: 2001,
        2001: 2002,
        2002: 2000,
    }
    expected = []
    for node in links:
        path, end = traverse_chain(links, node)
        expected.append((node, None, None) if end in path else (node, end, len(path)))
    assert_same_rows(
        find_chain_ends(table(spark, "node int, next int", links.items())), expected
    )


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_chain_positions(spark, links_per_task):
    rng = random.Random(3)
    chains = [
        {node: rng.choice([None, *range(size + 1)]) for node in [None, *range(size)]}
        for size in range(40)
    ]
    chains += [
        {None: 0, **{n: n + 1 for n in range(150)}, 150: 70, 999: 5},
        {1: 2, 2: None},
    ]
    rows, expected = [], []
    for chain_id, links in enumerate(chains):
        positions, _ = traverse_chain(links, None)
        for node, next_node in links.items():
            if node in positions:
                expected.append((len(rows), positions[node]))
            rows.append((len(rows), chain_id, node, next_node))
    links_df = table(spark, "id bigint, chain int, node int, next int", rows)
    assert_same_rows(compute_chain_positions(links_df, links_per_task), expected)


def test_connected_components_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(4).sample(range(-(10**6), 10**6), 3000)
    path = nodes[:1500]
    star = nodes[1500:2500]
    paired = nodes[2500:2900]
    isolated = nodes[2900:]
    pairs = list(zip(paired[::2], paired[1::2], strict=True))
    edges = [
        *zip(path, path[1:], strict=False),
        *((star[0], n) for n in star),
        *pairs,
        *pairs,
    ]
    labelled_df = connected_components(
        table(spark, "node bigint", zip(nodes)),
        table(spark, "a bigint, b bigint", edges),
        "node",
    )
    components = group_rows(
        collect_tuples(labelled_df.select("node", "component")), lambda row: row[1]
    ).values()
    assert {frozenset(node for node, _ in rows) for rows in components} == {
        frozenset(group) for group in (path, star, *pairs, *zip(isolated))
    }


@pytest.mark.parametrize("piece_size", [3, 100])
def test_pair_counts(spark, piece_size):
    rng = random.Random(5)
    items = [f"i{n}" for n in range(60)]
    itemsets = Counter(
        tuple(sorted(rng.sample(items, size))) for size in [1, 2, 3, 20] * 15
    )
    itemsets.update(list(itemsets)[:8])
    item_counts = Counter(item for itemset in itemsets.elements() for item in itemset)
    pair_counts = Counter(
        pair for itemset in itemsets.elements() for pair in combinations(itemset, 2)
    )
    frequent_items = materialize_with_metrics(
        table(spark, "item string", [(i,) for i, n in item_counts.items() if n >= 3])
    )
    result_df = count_pairs(
        table(spark, "items array<string>, copies bigint", itemsets.items()),
        frequent_items,
        3,
        piece_size,
    )
    assert_same_rows(
        result_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )


def verify_overlaps_and_count_pairs(spark, queries, candidates, top_k, **options):
    """Assert that `find_top_overlaps` matches brute force and return the number of pairs compared."""
    expected = []
    for query_id, query in enumerate(queries):
        top_matches = heapq.nlargest(
            top_k, ((len(query & items), n) for n, items in enumerate(candidates))
        )
        expected += [
            (query_id, n, size, rank)
            for rank, (size, n) in enumerate(top_matches, 1)
            if size
        ]

    def build_items_df(id_col, itemsets):
        rows = [
            (set_id, item) for set_id, items in enumerate(itemsets) for item in items
        ]
        return table(spark, f"{id_col} int, item string", rows)

    candidates_df = build_items_df("offer", candidates).selectExpr(
        "struct(offer AS number) AS offer", "item"
    )
    result = find_top_overlaps(
        build_items_df("seeker", queries), candidates_df, top_k, **options
    )
    assert_same_rows(
        result.best.select("seeker", "offer.number", "shared", "rank"), expected
    )
    return result.compared


@pytest.mark.parametrize(
    ("common_items", "pairs_per_row"), [(4, 10**6), (4, 7), (4, 0), (40, 0)]
)
def test_top_overlaps_match_brute_force(
    spark, as_if_large, common_items, pairs_per_row
):
    rng = random.Random(6)

    def generate_itemsets(count):
        return [
            {f"common {n}" for n in range(common_items) if rng.random() < 0.45}
            | {f"rare {rng.randrange(150)}" for _ in range(rng.randrange(3))}
            for _ in range(count)
        ]

    all_rare_items = {f"rare {n}" for n in range(1000)}
    queries = [*generate_itemsets(150), all_rare_items]
    candidates = [all_rare_items, *generate_itemsets(400)]
    verify_overlaps_and_count_pairs(
        spark, queries, candidates, 3, pairs_per_row=pairs_per_row
    )


def test_frequent_items_do_not_cause_all_pairs_comparison(spark):
    rng = random.Random(9)
    items = [f"subject {n}" for n in range(36)]
    queries = [set(rng.sample(items, rng.randint(8, 16))) for _ in range(200)]
    candidates = [set(rng.sample(items, rng.randint(1, 5))) for _ in range(40_000)]
    assert (
        verify_overlaps_and_count_pairs(spark, queries, candidates, 10)
        < len(queries) * len(candidates) / 15
    )


def test_small_set_comparisons_are_bounded_by_subset_count(spark):
    rng = random.Random(3)
    items = [f"subject {n}" for n in range(40)]

    def generate_itemsets(count):
        return [
            {"everywhere", *rng.sample(items, rng.randint(0, 2))} for _ in range(count)
        ]

    queries = generate_itemsets(300)
    candidates = [set(rng.sample(items, 4)) for _ in range(4000)]
    num_pairs = verify_overlaps_and_count_pairs(
        spark, queries, generate_itemsets(2000) + candidates, 3
    )
    assert num_pairs <= 3 * sum(2 ** len(query) - 1 for query in queries)


def test_large_and_small_sets_are_ranked_together(spark):
    rng = random.Random(4)
    items = [f"subject {n}" for n in range(24)]

    def generate_itemsets(count):
        sizes = [rng.randint(0, 4) for _ in range(count)] + [8, 9, 24]
        return [set(rng.sample(items, size)) for size in rng.sample(sizes, len(sizes))]

    verify_overlaps_and_count_pairs(
        spark, generate_itemsets(800), generate_itemsets(2000), 5
    )


def test_reading_lists_handle_skew_nulls_ties_and_duplicates(spark):
    def make_page(guide_id, subjects):
        return guide_id, f'<meta name="DC.Subject" content="{subjects}">'

    pages = [make_page(guide_id, "Maps, , Rivers") for guide_id in range(100)]
    pages += [
        pages[0],
        make_page(None, "Maps"),
        make_page(100, ""),
        make_page(101, "Unheld"),
        (102, None),
    ]
    bibs = [(n, f"r{n}", at(1), ["maps"]) for n in range(200)]
    bibs += 2 * [(200, "undated", None, ["Maps", "maps.", None, "", "rivers"])]
    bibs += [(201, record_id, at(2), ["maps", "rivers"]) for record_id in (None, "")]
    bibs += [(202, "r199", at(2), None), (203, "r198", at(2), [])]
    reading_lists_df = build_reading_lists(
        table(spark, "guide_id bigint, content string", pages),
        table(
            spark,
            "bib_id bigint, id string, loaded_at timestamp, subjects array<string>",
            bibs,
        ),
        count=3,
    )
    top_matches = [(1, 200, "undated", 2), (2, 197, "r197", 1), (3, 196, "r196", 1)]
    assert_same_rows(
        reading_lists_df,
        [(guide_id, *row) for guide_id in range(100) for row in top_matches],
    )
    assert dict(reading_lists_df.dtypes)["shared"] == "bigint"


def compute_neighbours(spark, matrix, **options):
    vectors_df = table(
        spark, "id bigint, vector array<double>", enumerate(matrix.tolist())
    )
    neighbours_df = nearest_neighbours(vectors_df, **options).select(
        "id", "rank", "neighbour", "similarity"
    )
    return dict(enumerate(matrix)), collect_tuples(neighbours_df)


def test_neighbour_recall_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(7).dirichlet(np.full(100, 0.02), 4500)
    matrix[::3] = matrix[0]
    assert neighbour_recall(*compute_neighbours(spark, matrix)) >= 0.93


def test_neighbour_recall_when_all_rows_share_dominant_topics(spark, caplog):
    rng, size = np.random.default_rng(8), 40_000
    matrix = np.zeros((size, 100))
    matrix[:, :5] = rng.uniform(1.0, 1.2, (size, 5))
    secondary_topics = 5 + rng.random((size, 95)).argsort(axis=1)[:, :4]
    np.put_along_axis(
        matrix, secondary_topics, rng.uniform(0.8, 1.0, (size, 4)), axis=1
    )
    vectors, rows = compute_neighbours(spark, matrix, max_sweeps=4)
    assert (
        neighbour_recall(vectors, rows, every=50) >= 0.9
        and "WARNING" not in caplog.text
    )


def test_neighbour_search_warns_on_low_recall(spark, as_if_large, caplog):
    matrix = np.random.default_rng(8).dirichlet(np.full(40, 0.3), 600)
    assert (
        0
        < neighbour_recall(*compute_neighbours(spark, matrix, reach=3, max_sweeps=2))
        < 0.96
    )
    assert re.search("WARNING .* sweep 2 of the neighbour search", caplog.text)


@pytest.mark.parametrize("size", [1, 2])
def test_neighbours_in_tiny_tables(spark, size):
    vectors, rows = compute_neighbours(spark, np.eye(3)[:size])
    assert len(rows) == size * (size - 1) and neighbour_recall(vectors, rows) == 1


def test_lookup_salts_skewed_key_using_hashable_nested_fields(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(2000).selectExpr(
        "'hot' AS key",
        "struct(id, map(1, 2) AS pairs, parse_json('1') AS variant) AS row",
        "array(map(1, 2)) AS `a.b`",
        "1 AS `a``b`",
    )
    joined_df = lookup(df, table(spark, "key string, value int", [("hot", 1)]), ["key"])
    assert joined_df.count() == 2000 and largest_task_share(joined_df) < 0.3
