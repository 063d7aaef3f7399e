"""Tests for detecting benchmark contamination in documents."""

import math
import random

import pytest

from shelfwork.llm.decontamination import (
    LeakSettings,
    _compute_item_signatures,
    benchmark_leaks,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    replace_words,
    generate_text,
    shingles,
    with_colliding_columns,
)
from tests.support import assert_same_rows, table


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def test_sample_matches_reference_sql(spark, sample):
    rows = assert_matches_sql(
        spark, benchmark_leaks, sample.path, "documents", "benchmark"
    )
    assert 0 < sum(row["contaminated"] for row in rows) < len(rows) / 10


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_matches_brute_force_across_item_and_document_sizes(
    spark, as_if_large, percent
):
    rng = random.Random(1)
    items = [
        generate_text(f"item {size}", size) for size in (5, 6, 9, 14, 24, 40, 100, 700)
    ]
    texts = [
        f"{generate_text(n, rng.choice([0, 9, 300]))} "
        f"{replace_words(item, n, rng.randrange(len(item) // 30 + 2))}"
        for n, item in enumerate(items * 25)
    ]
    texts += [
        f"{generate_text(1, 50_000)} {items[0]} {generate_text(2, 50_000)}",
        " ".join(items),
        generate_text(3, 500),
    ]
    doc_shingles, item_shingles = (
        [shingles(text, 5) for text in dataset] for dataset in (texts, items)
    )
    expected = [
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in enumerate(doc_shingles)
        for item_id, item in enumerate(item_shingles)
        if 100 * len(doc & item) >= percent * len(item)
    ]
    settings = LeakSettings(min_containment=percent / 100)
    docs = documents(spark, enumerate(texts))
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)), settings)
    assert_same_rows(leaks.select("key.doc_id", "item_id", "containment"), expected)


def test_boilerplate_is_excluded_from_signatures_but_counts_toward_containment(spark):
    instruction = generate_text("instruction", 24)
    items = benchmark(
        spark, [(n, f"{instruction} {generate_text(n, 30)}") for n in range(200)]
    )
    signatures = _compute_item_signatures(items, LeakSettings()).selectExpr(
        "explode(signature)"
    )
    assert signatures.groupBy("col").count().filter("count = 200").isEmpty()
    docs = documents(
        spark, [(n, f"{instruction} {generate_text(7, n)}") for n in (0, 4, 5, 30)]
    )
    leaks = find_leaks(docs, items).select("key.doc_id", "item_id", "containment")
    assert_same_rows(leaks, [(5, 7, 0.5), (30, 7, 1.0)])


@pytest.mark.parametrize("share", [0.3, 0.5, 0.8, 1.0])
def test_signature_length_bounds_miss_rate_for_every_size_in_partition(share):
    settings = LeakSettings(min_containment=share)
    for size in range(1, 600):
        length = min(settings.signature_length(2 ** math.ceil(math.log2(size))), size)
        max_missing = size - math.ceil(size * share - 1e-9)
        assert (
            math.comb(max_missing, length) / math.comb(size, length)
            <= settings.miss_rate
        )
    assert settings.signature_length(4) <= settings.signature_length(2**30) <= 40


def test_flags_and_drops_leaks_in_edge_case_rows(spark):
    item = "What is the capital of the moon, and why?"
    items = benchmark(
        spark, [(2, item), (2, item), (1, item), (3, "Yes"), (4, None), (None, "?!")]
    )
    quoted = "Quiz: WHAT is the\ncapital of the Moon -- and why"
    rows = [(1, quoted), (1, quoted), (1, "yes we can"), (None, item)]
    rows += [(2, None), (3, ""), (4, "yes.")]
    docs = with_colliding_columns(documents(spark, rows))
    leaks = find_leaks(docs, items)
    flagged = flag_leaks(docs, leaks)
    assert_same_rows(
        flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment"),
        [
            *[(1, True, 2, 1, 1.0)] * 2,
            *((doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3)),
            (None, True, 2, 1, 1.0),
            (4, True, 1, 3, 1.0),
        ],
    )
    clean = drop_leaks(docs, leaks)
    assert_same_rows(clean.select("doc_id", "text"), [rows[2], rows[4], rows[5]])
    assert_colliding_columns_preserved(flagged)
    assert_colliding_columns_preserved(clean)


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).isEmpty()
