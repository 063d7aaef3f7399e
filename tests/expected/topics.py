"""Brute-force evaluation metrics for topic models and topic mixtures."""

import numpy as np

from tests.expected.common import group_rows, stop_words, tokenize


def tokenize_bibs(tables):
    stop_terms = stop_words(tables, "catalog")
    return {
        row["bib_id"]: tokenize(
            stop_terms, row["titles"], row["subjects"], row["notes"]
        )
        for row in tables["stored_bibs"]
    }


def term_probabilities(model_rows):
    totals = np.sum([row["weights"] for row in model_rows], axis=0)
    return {row["term"]: np.array(row["weights"]) / totals for row in model_rows}


def log_likelihood_gap_bound(probabilities, tokens, mixture):
    """Return an upper bound on the per-token log-likelihood gap from `mixture` to the optimum."""
    likelihoods = np.array([probabilities[token] for token in tokens])
    estimate = np.full(len(mixture), 1 / len(mixture))
    for _ in range(100):
        estimate *= (likelihoods / (likelihoods @ estimate)[:, None]).mean(axis=0)
    max_gradient = (likelihoods / (likelihoods @ estimate)[:, None]).mean(axis=0).max()
    return np.log(likelihoods @ estimate / (likelihoods @ mixture)).mean() + np.log(
        max_gradient
    )


def mean_term_overlap_within_and_between(topics, term_sets):
    """Return the mean shared term count for same-topic and for different-topic document pairs."""

    def count_overlaps_and_pairs(docs):
        postings = group_rows(
            (term for terms in docs for term in terms), lambda t: t
        ).values()
        return np.array(
            [sum(len(p) * (len(p) - 1) for p in postings), len(docs) * (len(docs) - 1)]
        )

    groups = group_rows(
        zip(topics, term_sets, strict=True), lambda pair: pair[0]
    ).values()
    within = sum(
        count_overlaps_and_pairs([terms for _, terms in group]) for group in groups
    )
    between = count_overlaps_and_pairs(term_sets) - within
    return within[0] / within[1], between[0] / between[1]


def neighbour_recall(vectors, rows, k=5, tolerance=0.05, every=1):
    """Validate (id, rank, neighbour, similarity) rows and return recall@k within `tolerance`."""
    unit_vecs = {
        key: vector / np.linalg.norm(vector) for key, vector in vectors.items()
    }
    matrix = np.array(list(unit_vecs.values()))
    rows_by_id = group_rows(sorted(rows), lambda row: row[0])
    assert set(rows_by_id) <= set(unit_vecs)
    hits = []
    for index, key in list(enumerate(unit_vecs))[::every]:
        ranks, neighbours, scores = (
            [row[n] for row in rows_by_id[key]] for n in (1, 2, 3)
        )
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= k
        assert len({key, *neighbours}) == len(ranks) + 1
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(
            scores, [unit_vecs[key] @ unit_vecs[n] for n in neighbours], atol=1e-9
        )
        exact = np.sort(np.delete(matrix @ unit_vecs[key], index))[::-1][:k]
        hits += [
            n < len(scores) and scores[n] >= best - tolerance
            for n, best in enumerate(exact)
        ]
    return np.mean(hits) if hits else 1.0
