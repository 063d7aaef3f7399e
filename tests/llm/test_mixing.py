"""Tests for mixing sources according to target weights."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfwork.llm.mixing import (
    MixSettings,
    apply_mix,
    plan_mix,
    assign_cyclic_weights,
    source_mix,
)
from tests.expected.common import group_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows, collect_dicts, table, collect_tuples


def compute_exact_targets(sizes):
    """Compute source targets, iteratively capping at 2x source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    remaining = Fraction(3, 2) * sum(sizes.values())
    while weights:
        per_weight = remaining / sum(weights.values())
        allocations = {
            source: per_weight * weight for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(rows, get_input_size, get_sampled_size):
    by_source = group_rows(rows, lambda row: row["source"])
    sizes = {
        source: sum(map(get_input_size, group)) for source, group in by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        group = by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert all(row["target"] == pytest.approx(float(target)) for row in group)
        assert (
            abs(sum(map(get_sampled_size, group)) - target)
            <= max(map(get_input_size, group)) / 2 + 1e-6
        )
    assert all(0 <= row["copies"] <= 2 for row in rows)


def test_sample_mix_meets_targets(spark, sample):
    rows = collect_dicts(source_mix(spark, sample.path))
    assert_same_rows(
        [(row["doc_id"], row["size"]) for row in rows],
        [(row["doc_id"], len(words(row["text"]))) for row in sample["documents"]],
    )
    assert_meets_targets(rows, lambda row: row["size"], lambda row: row["taken"])


@pytest.fixture
def odd_rows():
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["B", "a", "é", "\U0001f600", "\uffff", "", None]
    return [
        *(
            (n, generate_text(n, rng.randrange(1, 90)), rng.choice(sources))
            for n in range(600)
        ),
        *[(7000, generate_text(1, 9), "hot")] * 3,
        (7000, generate_text(2, 9), "a"),
        (None, generate_text(3, 9), "a"),
        (7001, generate_text(4, 20_000), "hot"),
        (7002, None, "wordless"),
        (7003, " \n", "wordless"),
        (7004, "", "hot"),
    ]


def test_edge_case_rows_meet_targets_regardless_of_order_and_partitioning(
    spark, as_if_large, odd_rows
):
    docs = documents(spark, odd_rows)
    weights = assign_cyclic_weights(docs)
    plan = plan_mix(docs, weights)
    assert_meets_targets(
        collect_dicts(plan),
        lambda row: row["size"] * row["rows"],
        lambda row: row["size"] * row["rows"] * row["copies"],
    )
    assert_same_rows(
        plan, plan_mix(documents(spark, odd_rows[::-1]).repartition(5), weights)
    )


def test_apply_mix_replicates_entire_rows(spark, odd_rows):
    docs = with_colliding_columns(documents(spark, odd_rows))
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    mixed = apply_mix(docs, plan)
    expected = Counter()
    for row in collect_dicts(plan):
        expected[row["key"]["doc_id"], row["source"]] += row["rows"] * row["copies"]
    assert Counter(collect_tuples(mixed.select("doc_id", "source"))) == +expected
    assert mixed.columns == docs.columns
    assert_colliding_columns_preserved(mixed)


def test_sampling_matches_target_size_and_inclusion_probabilities(spark):
    docs = documents(spark, [(n, "text") for n in range(8000)])
    weights = table(spark, "source string, weight double", [("web", 1.0)])
    preference = F.lit([0.0, 1.0, 2.0, 5.0])[F.col("doc_id") % 4]
    plan = plan_mix(docs, weights, MixSettings(volume=1.25), F.lit(1), preference)
    assert collect_tuples(plan.agg(F.sum("copies"))) == [(10_000,)]
    observed_rates = dict(
        collect_tuples(plan.groupBy("inclusion").agg(F.avg("copies") - 1))
    )
    assert observed_rates == pytest.approx(
        {0: 0, 0.125: 0.125, 0.25: 0.25, 0.625: 0.625}, abs=0.025
    )


def test_document_with_inclusion_probability_one_is_always_sampled(spark):
    docs = documents(
        spark, [(n, "text", "web" if n < 50 else "unweighted") for n in range(60)]
    )
    weights = table(
        spark, "source string, weight double", [("web", 1.0), ("absent", 9.0)]
    )
    preference = F.when(F.col("doc_id") == 0, 1000.0).otherwise(1.0)
    samples = []
    for seed in (1, 2):
        plan = plan_mix(
            docs, weights, MixSettings(0.1, seed=seed), F.lit(1), preference
        )
        samples.append(
            {
                doc_id
                for (doc_id,) in collect_tuples(apply_mix(docs, plan).select("doc_id"))
            }
        )
    assert all(
        len(doc_ids) == 6 and min(doc_ids) == 0 and max(doc_ids) < 50
        for doc_ids in samples
    )
    assert samples[0] != samples[1]


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))).isEmpty()
