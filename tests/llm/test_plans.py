"""Tests for the physical plan properties that corpus operators rely on at scale."""

import re

import pytest

from shelfwork.llm.decontamination import (
    benchmark_leaks,
    drop_leaks,
    find_leaks,
    read_benchmark,
)
from shelfwork.llm.jaccard_join import drop_near_duplicates
from shelfwork.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from shelfwork.llm.personal_data import find_personal_data
from shelfwork.llm.quality import keep_quality
from shelfwork.llm.secret_scan import secret_spans
from shelfwork.llm.sharding import assign_shards, document_shards
from tests.llm.corpus import documents, generate_text
from tests.support import shuffled_columns


@pytest.fixture
def docs(spark):
    return documents(
        spark, [(doc_id, generate_text(doc_id // 2, 60)) for doc_id in range(10)]
    )


def count_shuffled_text_columns(plans):
    return sum(name in ("row", "text", "first") for name in shuffled_columns(plans))


@pytest.mark.parametrize("query", [benchmark_leaks, document_shards, secret_spans])
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample, plans_so_far, query
):
    plans = plans_so_far(query(spark, sample.path))
    assert not re.search(
        r"^\(\d+\) \w*(Python|Arrow|Pandas|Cartesian|NestedLoop)", plans, re.M
    )


@pytest.mark.parametrize("operator", [find_personal_data, keep_quality])
def test_scans_do_not_shuffle_text(docs, plans_so_far, operator):
    assert count_shuffled_text_columns(plans_so_far(operator(docs))) == 0


def test_mixing_shuffles_text_once(docs, as_if_large, plans_so_far):
    mixed = apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))
    assert count_shuffled_text_columns(plans_so_far(mixed)) == 1


def test_sharding_shuffles_text_once(docs, as_if_large, plan_of):
    assert shuffled_columns(plan_of(assign_shards(docs))).count("row") == 1


def test_deduplication_shuffles_text_once(docs, as_if_large, plan_of):
    assert count_shuffled_text_columns(plan_of(drop_near_duplicates(docs))) == 1


def test_drop_leaks_shuffles_only_candidate_rows(
    spark, sample, docs, as_if_large, plan_of
):
    plan = plan_of(
        drop_leaks(docs, find_leaks(docs, read_benchmark(spark, sample.path)))
    )
    assert count_shuffled_text_columns(plan) == 1
    assert re.search(r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", plan)
