"""Test vocabularies and topic models on a synthetic corpus with three ground-truth topics."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import CountVectorizer

from shelfwork.functions.mixtures import best_topic
from shelfwork.operators import count_blocks, topic_model
from shelfwork.operators.inference import infer_topics
from shelfwork.operators.topic_model import TopicModel, TopicSettings, train_topic_model
from shelfwork.operators.vocabulary import (
    build_vocabulary,
    collect_vocabulary_terms,
    add_count_vectors,
)
from shelfwork.plans.topics.shared_model import (
    refresh_model,
    topic_inference,
    topic_model_refresh,
)
from tests.odd_tables import ROW_BUILDERS
from tests.support import assert_same_rows, table, collect_tuples, write_table

SCHEMA = "id int, theme string, tokens array<string>"
SETTINGS = TopicSettings(topics=3)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    themes = ["map", "song", "ship"] * 400
    rows = [
        (n, t, [f"{t}{rng.randrange(20)}" for _ in range(30)])
        for n, t in enumerate(themes)
    ]
    return table(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def model(corpus):
    return train_topic_model(corpus, SETTINGS).model


def test_each_theme_maps_to_distinct_topic(corpus, model):
    inferred_df = infer_topics(add_count_vectors(corpus, model.terms), model)
    pairs = collect_tuples(
        inferred_df.select("theme", best_topic("mixture")).distinct()
    )
    assert len(pairs) == len({topic for _, topic in pairs}) == 3
    for theme, topic in pairs:
        assert all(term.startswith(theme) for term in model.labels()[topic].split())


def test_training_is_independent_of_input_partitioning(corpus, model):
    retrained = train_topic_model(corpus.repartition(7, "tokens"), SETTINGS).model
    assert retrained.terms == model.terms and np.array_equal(
        retrained.weights, model.weights
    )


def test_duplicate_documents_contribute_to_weights(spark, corpus):
    duplicates_df = table(spark, SCHEMA, [(0, "map", ["map1"] * 30)] * 1200)
    weights = train_topic_model(corpus.union(duplicates_df), SETTINGS).model.weights
    assert weights[0].sum() / weights.sum() == pytest.approx(0.5, abs=0.05)


def test_training_uses_every_document_in_large_corpus(spark):
    rng = random.Random(2)
    themes = ["map", "song", "ship", "rock"] * 5000
    rows = [
        (
            n,
            t,
            [f"{t}{k}" for k in rng.sample(range(40), 16)]
            + [f"mark{n}"] * (n % 25 == 0),
        )
        for n, t in enumerate(themes)
    ]
    model, vectorized_df = train_topic_model(
        table(spark, SCHEMA, rows), TopicSettings(topics=4)
    )
    assert vectorized_df.selectExpr("sum(size(counts))").first()[0] > 300_000
    marker_ids = [
        term_id for term_id, term in enumerate(model.terms) if term.startswith("mark")
    ]
    assert model.weights[marker_ids].sum(axis=1) == pytest.approx(
        [1.04] * 800, abs=1e-4
    )


def test_executor_aggregation_matches_driver_aggregation(corpus, monkeypatch):
    settings = TopicSettings(topics=3, iterations=2)
    baseline = train_topic_model(corpus, settings).model
    monkeypatch.setattr(count_blocks, "_MAX_COLLECTED_CELLS", 0)
    assert np.array_equal(
        train_topic_model(corpus, settings).model.weights, baseline.weights
    )


def test_empty_shared_model_retains_100_topics(spark, tmp_path):
    for name in ("stored_bibs", "stop_terms", "saved_model"):
        rows = [] if name == "saved_model" else ROW_BUILDERS[name]()
        write_table(tmp_path / f"{name}.parquet", name, rows)
    mixtures_df = topic_inference(spark, str(tmp_path)).select("mixture").distinct()
    assert collect_tuples(mixtures_df) == [([0.0] * 100,)]
    refreshed_df = topic_model_refresh(spark, str(tmp_path)).selectExpr(
        "size(weights)", "is_new"
    )
    assert collect_tuples(refreshed_df.distinct()) == [(100, True)]


def test_model_round_trips_through_table(spark, model):
    loaded = TopicModel.from_table(model.to_table(spark).repartition(3))
    assert loaded.terms == model.terms and np.array_equal(loaded.weights, model.weights)


def test_from_table_rejects_oversized_or_ragged_model(spark, model, monkeypatch):
    ragged_df = table(spark, "saved_model", [(0, "a", [1.0]), (1, "b", [1.0, 2.0])])
    with pytest.raises(ValueError, match="same number"):
        TopicModel.from_table(ragged_df)
    monkeypatch.setattr(topic_model, "MAX_MODEL_WEIGHTS", 100)
    with pytest.raises(ValueError, match="exceed"):
        TopicModel.from_table(model.to_table(spark))


def test_refresh_assigns_new_term_to_topic_of_cooccurring_terms(spark, model):
    rows = [(n, "ship", [f"ship{n % 20}", "ship1", "ferry"] * 50) for n in range(200)]
    refreshed = refresh_model(table(spark, SCHEMA, rows), model)
    ship_topic = model.probabilities[model.terms.index("ship1")].argmax()
    assert refreshed.terms == [*model.terms, "ferry"]
    for topic, (old, new) in enumerate(
        zip(model.labels(), refreshed.labels(), strict=True)
    ):
        assert "ferry" in new if topic == ship_topic else old == new


def test_vocabulary_size_and_min_document_frequency(spark):
    documents_df = table(
        spark, "tokens array<string>", zip([list("zzzzcb"), list("bca"), ["a"], []])
    )
    assert_same_rows(
        build_vocabulary(documents_df, 2), [(0, "z", 4, 1), (1, "a", 2, 2)]
    )
    assert collect_vocabulary_terms(documents_df, size=2, min_documents=2) == ["a", "b"]


def test_vocabulary_matches_mllib(corpus):
    cv_model = CountVectorizer(inputCol="tokens", minDF=315.0).fit(corpus)
    assert 0 < len(cv_model.vocabulary) < 60
    assert set(collect_vocabulary_terms(corpus, min_documents=315)) == set(
        cv_model.vocabulary
    )
