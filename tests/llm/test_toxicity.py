"""Tests for toxic passage detection. The insults are made-up words."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwork.llm.passages import find_maximal_segments
from shelfwork.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_dicts, table, collect_tuples

LABELS = "doc_id bigint, toxic int"
INSULTS = ["grobnak", "grobnaks", "grobnaked", "zulp", "vexmor"]


def best_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    segment = (offset + start, offset + end - 1, total)
    before = best_segments(scores[:start], offset)
    after = best_segments(scores[end:], offset + end)
    return [*before, segment, *after]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (n, prefix_sums[n], prefix_sums[n + 1])
        for n, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (seg.first, seg.last, seg.high - seg.low)
        for seg in find_maximal_segments(positive_steps)
    ]
    assert actual == best_segments(scores)


def test_classifies_held_out_sample_documents(spark, sample):
    rows = collect_dicts(toxicity_scores(spark, sample.path))
    assert len(rows) == len(sample["documents"])
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    labels = {label["doc_id"]: label["toxic"] for label in sample["labels"]}
    clean_scores, toxic_scores = (
        np.array(
            [
                r["score"]
                for r in rows
                if r["held_out"] and labels.get(r["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.7 and (clean_scores >= 0.7).mean() < 0.02


@pytest.fixture(scope="module")
def examples():
    """Return labeled texts: every fourth has four consecutive insults; some clean ones have one."""
    rng = random.Random(1)

    def make_text(doc_id):
        n_insults = 4 if doc_id % 4 == 0 else int(doc_id % 25 == 1)
        return " ".join(
            [
                generate_text(doc_id, 60),
                *rng.choices(INSULTS, k=n_insults),
                generate_text(-doc_id, 60),
            ]
        )

    return [
        (doc_id, make_text(doc_id), int(doc_id % 4 == 0)) for doc_id in range(1, 801)
    ]


def fit_model(spark, examples, settings=ToxicitySettings()):
    labels = table(spark, LABELS, [(doc_id, toxic) for doc_id, _, toxic in examples])
    return fit_toxicity(
        documents(spark, [row[:2] for row in examples]), labels, settings
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_model(spark, examples)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "Zulp, w1 VEXMOR w2 grobnak-zulp vexmor zulp",
        "grobnakish" + " zulp" * 5,
    ]
    long_text = f"é {generate_text(1, 30_000)} {passages[0]}! {generate_text(2, 30_000)} ({passages[1]}) {generate_text(3, 500)}"
    sparse_insult_text = " zulp ".join(generate_text(n, 5000) for n in range(12))
    texts = [long_text, sparse_insult_text, generate_text(4, 100), "", None]
    scored = sorted(
        collect_dicts(score_toxicity(documents(spark, enumerate(texts)), model)),
        key=str,
    )
    assert [
        long_text[span["start"] : span["end"]] for span in scored[0]["passages"]
    ] == passages
    assert scored[0]["score"] > 0.9
    assert all(row["score"] < 0.3 and not row["passages"] for row in scored[1:])


def test_duplicates_and_invalid_labels_do_not_change_model(
    spark, as_if_large, examples, model
):
    duplicates = [(-n, *examples[3][1:]) for n in range(1, 300)]
    edge_cases = [
        examples[0],
        (4, examples[3][1], 0),
        (None, "zulp", 0),
        (900, "zulp", None),
    ]
    assert fit_model(spark, examples[::-1] + duplicates + edge_cases) == model


def test_class_imbalance_does_not_add_neutral_words_to_lexicon(spark):
    clean = [(n, generate_text(n, 200), 0) for n in range(1000)]
    toxic = [(-n, f"zulp {n}once {generate_text(-n, 5)}", 1) for n in range(1, 5)]
    assert {term.rstrip("*") for term in fit_model(spark, clean + toxic).lexicon} == {
        "zul",
        "zulp",
    }


def test_respects_max_terms_and_max_examples(spark, examples):
    assert len(fit_model(spark, examples, ToxicitySettings(max_terms=2)).lexicon) == 2
    assert not fit_model(spark, examples, ToxicitySettings(max_examples=3)).lexicon


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_scores_are_constant_when_a_class_is_missing(spark, examples, label, expected):
    model = fit_model(
        spark, [(doc_id, text, label) for doc_id, text, _ in examples[:50]]
    )
    docs = documents(spark, [(1, "zulp zulp"), (1, "zulp zulp"), (None, None)])
    scores = [
        score
        for (score,) in collect_tuples(score_toxicity(docs, model).select("score"))
    ]
    assert scores == pytest.approx([expected] * 3, abs=0.05)


def test_other_columns_pass_through(spark, model):
    docs = with_colliding_columns(documents(spark, [(1, "zulp")])).selectExpr(
        "*", "'x' AS score"
    )
    assert_colliding_columns_preserved(score_toxicity(docs, model))
    assert score_toxicity(documents(spark, []), fit_model(spark, [])).isEmpty()
