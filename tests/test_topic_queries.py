"""Test queries that fit or apply topic models. Topic IDs are arbitrary, so check invariants."""

from collections import Counter

import numpy as np
import pytest

from shelfwork.operators.inference import tag_columns
from tests.expected import catalog, guides, harvest
from tests.expected.common import (
    NO_PUNCTUATION,
    group_rows,
    stop_words,
    vocabulary,
    tokenize,
)
from tests.expected.topics import (
    tokenize_bibs,
    mean_term_overlap_within_and_between,
    log_likelihood_gap_bound,
    term_probabilities,
)
from tests.support import assert_same_rows, values


def assert_one_value_per_key(pairs):
    assert all(
        len(group) == 1
        for group in group_rows(set(pairs), lambda pair: pair[0]).values()
    )


def assert_labels(topics_and_labels, terms):
    assert_one_value_per_key(topics_and_labels)
    for _, label in set(topics_and_labels):
        assert (
            len(set(label.split()) & set(terms))
            == len(label.split())
            == min(20, len(terms))
        )


def assert_topics_cluster_similar_documents(topics, term_sets):
    if len(topics) >= 100:
        within, between = mean_term_overlap_within_and_between(topics, term_sets)
        assert within > between


def assert_tags(tokens_and_tags, terms, num_topics):
    """Validate tags, given one (tokens, tags) pair per document in descending tag score order."""
    tagged_docs = []
    for tokens, tags in tokens_and_tags:
        known_tokens = sorted(token for token in tokens if token in terms)
        tags = [tag for tag in tags if tag is not None]
        assert len({tag["cluster_id"] for tag in tags} & set(range(num_topics))) == (
            4 if known_tokens else 0
        )
        scores = [tag["score"] for tag in tags]
        assert scores == sorted(scores, reverse=True) and sum(scores) <= 1
        assert all(score >= 0 for score in scores)
        if known_tokens:
            tagged_docs.append((known_tokens, tags))
    assert_labels(
        [(tag["cluster_id"], tag["value"]) for _, tags in tagged_docs for tag in tags],
        terms,
    )
    assert_one_value_per_key(
        (str(known_tokens), str([(tag["cluster_id"], tag["score"]) for tag in tags]))
        for known_tokens, tags in tagged_docs
    )
    assert_topics_cluster_similar_documents(
        [tags[0]["cluster_id"] for _, tags in tagged_docs],
        [set(known_tokens) for known_tokens, _ in tagged_docs],
    )


def assert_topic_descriptions(rows, terms, num_topics):
    assert len(rows) == num_topics * min(20, len(terms))
    for ranked in group_rows(
        sorted(rows, key=lambda r: r["rank"]), lambda r: r["topic"]
    ).values():
        weights = [row["weight"] for row in ranked]
        assert [row["rank"] for row in ranked] == list(range(1, len(ranked) + 1))
        assert len({row["term"] for row in ranked}) == len(ranked)
        assert all(terms[row["term"]] == row["term_id"] for row in ranked)
        assert weights == sorted(weights, reverse=True)
        assert min(weights) > 0 and sum(weights) <= 1 + 1e-12


def assert_index_rows(rows):
    terms = vocabulary(row["stop_removed"] for row in rows)
    assert all(
        row["tagged"] == bool(terms.keys() & row["stop_removed"]) for row in rows
    )
    assert_tags(
        [(row["stop_removed"], map(row.get, tag_columns())) for row in rows], terms, 100
    )


@pytest.mark.queries("document_topics")
def test_document_topics(tables, results):
    stopwords = stop_words(tables, "catalog")
    tokens = {
        row["doc_id"]: tokenize(
            stopwords, [(row["text"] or "").translate(NO_PUNCTUATION)]
        )
        for row in tables["documents"]
    }
    rows = sorted(results["document_topics"], key=lambda row: row["rank"])
    tags = group_rows(rows, lambda row: row["doc_id"])
    assert_tags(
        [(tokens[key], tags[key]) for key in tokens], vocabulary(tokens.values()), 10
    )


@pytest.mark.queries("catalog_topics_to_index", "catalog_topic_terms")
def test_catalog_topics(tables, results):
    tokens = tokenize_bibs(tables)
    rows = results["catalog_topics_to_index"]
    assert_same_rows(
        (tuple(row.values())[:4] for row in rows),
        (
            (r["bib_id"], r["id"], r["subjects"], tokens[r["bib_id"]])
            for r in tables["stored_bibs"]
        ),
    )
    assert_index_rows(rows)

    topic_terms = sorted(results["catalog_topic_terms"], key=lambda row: row["rank"])
    assert_topic_descriptions(topic_terms, vocabulary(tokens.values()), 100)
    # The two queries train their models independently and must produce the same topics.
    terms_by_topic = group_rows(topic_terms, lambda row: row["topic"])
    for tag in filter(None, (row["topic_3"] for row in rows)):
        assert tag["value"] == " ".join(
            row["term"] for row in terms_by_topic[tag["cluster_id"]]
        )


@pytest.mark.queries("marc_files_to_index")
def test_marc_files_to_index(tables, results):
    stopwords = stop_words(tables, "catalog")
    rows = results["marc_files_to_index"]
    assert_same_rows(
        (tuple(row.values())[:4] for row in rows),
        (
            (path, number, subjects, tokenize(stopwords, all_text))
            for path, number, _, subjects, _, all_text in catalog.catalog_load(tables)
        ),
    )
    assert_index_rows(rows)


@pytest.mark.queries("guide_topic_model", "guide_topic_profiles")
def test_guide_topics(tables, results):
    terms, pages = guides.vectorize_pages(guides.filter_and_tokenize_pages(tables))
    counts = {page["fetch_id"]: page["counts"] for page in pages}
    rows = results["guide_topic_model"]
    columns = ("fetch_id", "guide_id", "guide_name", "page_id", "page_name")
    assert_same_rows(
        (tuple(row.values())[:6] for row in rows),
        ((*map(page.get, columns), sum(page["counts"].values())) for page in pages),
    )
    for row in rows:
        assert len(row["mixture"]) == 10 and min(row["mixture"]) >= 0
        assert sum(row["mixture"]) == pytest.approx(1 if row["counted_tokens"] else 0)
        dominant_topic = max(zip(row["mixture"], range(10), strict=True))[1]
        assert row["best_topic"] == (dominant_topic if row["counted_tokens"] else None)
    nonempty_rows = [row for row in rows if row["counted_tokens"]]
    assert_labels(
        [(row["best_topic"], row["best_terms"]) for row in nonempty_rows], terms
    )
    assert_one_value_per_key(
        (str(counts[row["fetch_id"]]), str(row["mixture"])) for row in rows
    )
    assert_topics_cluster_similar_documents(
        [row["best_topic"] for row in nonempty_rows],
        [set(counts[row["fetch_id"]]) for row in nonempty_rows],
    )

    profiles = values(results["guide_topic_profiles"])
    assert_labels([(profile[1], profile[4]) for profile in profiles], terms)
    assert_same_rows(
        (profile[:4] for profile in profiles),
        (
            (guide_id, topic, len(guide_pages), float(weight))
            for guide_id, guide_pages in group_rows(
                nonempty_rows, lambda row: row["guide_id"]
            ).items()
            for topic, weight in enumerate(
                np.mean([row["mixture"] for row in guide_pages], axis=0)
            )
        ),
    )


@pytest.mark.queries("guide_fetch_to_stage", "manifest_to_topics")
def test_manifest_to_topics(tables, results):
    fetched_rows = [row | {"error": ""} for row in results["guide_fetch_to_stage"]]
    terms, pages = guides.vectorize_pages(
        guides.filter_and_tokenize_pages(tables, fetched_rows)
    )
    rows = results["manifest_to_topics"]
    assert_topic_descriptions(rows, terms, 10)
    corpus_stats = len(pages), sum(sum(page["counts"].values()) for page in pages)
    assert all((row["pages"], row["counted_tokens"]) == corpus_stats for row in rows)


@pytest.mark.queries("dc_set_topics")
def test_set_topics(tables, results):
    stopwords = stop_words(tables, "catalog")
    records = []
    for row in harvest.current(tables):
        texts = map(
            harvest.values(row["root"]).get, ("title", "subject", "description")
        )
        records.append((row["set_id"], tokenize(stopwords, *texts)))
    terms = vocabulary(tokens for _, tokens in records)
    set_sizes = Counter(set_id for set_id, tokens in records if terms.keys() & tokens)
    rows = results["dc_set_topics"]
    assert_same_rows(
        (tuple(row.values())[:3] for row in rows),
        (
            (set_id, topic, size)
            for set_id, size in set_sizes.items()
            for topic in range(10)
        ),
    )
    assert_labels([(row["topic"], row["terms"]) for row in rows], terms)
    for set_rows in group_rows(rows, lambda row: row["set_id"]).values():
        assert sum(row["weight"] for row in set_rows) == pytest.approx(1)


@pytest.mark.queries("topic_count_selection")
def test_topic_count_selection(tables, results):
    token_lists = tokenize_bibs(tables).values()
    terms = vocabulary(token_lists)
    num_records = sum(bool(terms.keys() & tokens) for tokens in token_lists)
    rows = sorted(results["topic_count_selection"], key=lambda row: row["topics"])
    assert [(row["topics"], row["records"]) for row in rows] == [
        (num_topics, num_records) for num_topics in (10, 25, 50, 100)
    ]
    assert [row for row in rows if row["chosen"]] == [
        min(rows, key=lambda r: r["perplexity"] or 0)
    ]
    for row in rows if num_records >= 500 else ():
        assert 0.1 <= row["held_out"] / num_records <= 0.3
        assert 1 <= row["perplexity"] < len(terms)


@pytest.mark.queries("topic_inference")
def test_inference_is_near_maximum_likelihood(tables, results):
    tokens = tokenize_bibs(tables)
    probabilities = term_probabilities(tables["saved_model"])
    rows = results["topic_inference"]
    assert len(rows) == len(tokens)
    for row in rows:
        known_tokens = [
            token for token in tokens[row["bib_id"]] if token in probabilities
        ]
        assert row["known_tokens"] == len(known_tokens) and len(row["mixture"]) == 100
        assert min(row["mixture"]) >= 0 and sum(row["mixture"]) == pytest.approx(
            1 if known_tokens else 0
        )
        assert (
            not known_tokens
            or log_likelihood_gap_bound(probabilities, known_tokens, row["mixture"])
            < 0.1
        )


@pytest.mark.queries("stream_topic_tagging", "topic_inference", "saved_topic_terms")
def test_streaming_tags_match_batch_inference(tables, results):
    rows = results["stream_topic_tagging"]
    batch_mixtures = {
        row["bib_id"]: row["mixture"] for row in results["topic_inference"]
    }
    assert len(rows) == len(batch_mixtures)
    topic_terms = sorted(results["saved_topic_terms"], key=lambda row: row["rank"])
    terms_by_topic = group_rows(topic_terms, lambda row: row["topic"])
    for row in rows:
        assert row["mixture"] == batch_mixtures[row["bib_id"]]
        ranked_topics = sorted(
            zip(row["mixture"], range(100), strict=True), reverse=True
        )
        for column, (weight, topic) in zip(tag_columns(), ranked_topics, strict=False):
            label = " ".join(entry["term"] for entry in terms_by_topic[topic])
            tag = {
                "cluster_id": topic,
                "score": float(np.float32(weight)),
                "value": label,
            }
            assert row[column] == (tag if row["known_tokens"] else None)


@pytest.mark.queries("topic_model_refresh", "topic_model_drift")
def test_refresh_preserves_term_and_topic_ids(tables, results):
    old_probs = term_probabilities(tables["saved_model"])
    rows = results["topic_model_refresh"]
    assert (
        len({row["term_id"] for row in rows})
        == len({row["term"] for row in rows})
        == len(rows)
    )
    assert_same_rows(
        ((row["term_id"], row["term"]) for row in rows if not row["is_new"]),
        ((row["term_id"], row["term"]) for row in tables["saved_model"]),
    )
    new_probs = term_probabilities(rows)
    assert all(
        len(weights) == 100 and (weights > 0).all() for weights in new_probs.values()
    )
    doc_freqs = Counter(
        token for tokens in tokenize_bibs(tables).values() for token in set(tokens)
    )
    assert {term for term, count in doc_freqs.most_common(100) if count > 1} <= set(
        new_probs
    )

    abs_diffs = (
        np.abs(weights - old_probs.get(term, 0)) for term, weights in new_probs.items()
    )
    expected_drift = sum(abs_diffs, np.zeros(100)) / 2
    assert expected_drift.max() < 0.26
    actual_drift = [
        (row["topic"], row["drift"]) for row in results["topic_model_drift"]
    ]
    assert_same_rows(actual_drift, enumerate(expected_drift.tolist()))
