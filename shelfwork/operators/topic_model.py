"""Fitting, storing and describing topic models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.count_blocks import (
    compute_topic_term_counts,
    compute_term_probabilities,
)
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.vocabulary import (
    VOCABULARY_SIZE,
    collect_vocabulary_terms,
    add_count_vectors,
)
from shelfwork.scratch import stored

log = logging.getLogger(__name__)

TERMS_PER_TOPIC = 20

# Every task holds the whole model in memory, so its size is capped. This many weights use 160 MB.
MAX_MODEL_WEIGHTS = 20_000_000

# Topic-term Dirichlet prior. The document-topic prior is 1 / topics.
_TERM_PRIOR = 0.01
# Mean of the random initial weights, which are gradually replaced during the first epoch.
_INITIAL_WEIGHT = 0.1
_E_STEP_ITERATIONS = 10


@dataclass(frozen=True)
class TopicSettings:
    """Vectorization and training settings. Each iteration reads one of `slices` mini-batches."""

    topics: int
    iterations: int = 20
    slices: int = 5
    vocabulary_size: int = VOCABULARY_SIZE
    min_documents: int = 1
    min_count: int = 1
    seed: int = 42


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A vocabulary sorted by term id, with each term's unnormalised weight in each topic."""

    term_ids: Sequence[int]
    terms: Sequence[str]
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame, default_num_topics: int = 1) -> "TopicModel":
        """Load a table of (term_id, term, weights) after validating its shape and size.

        An empty table yields a model with an empty vocabulary, which assigns no topics.
        """
        size = F.array_size("weights")
        num_terms, min_size, max_size = table.agg(
            F.count("*"), F.min(size), F.max(size)
        ).first()
        if num_terms == 0:
            return cls([], [], np.ones((0, default_num_topics)))
        if min_size != max_size:
            raise ValueError(
                "all terms of a model must have the same number of weights"
            )
        _validate_model_size(num_terms, max_size)
        arrow_table = (
            table.select("term_id", "term", "weights").toArrow().sort_by("term_id")
        )
        weights = (
            arrow_table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_terms, max_size)
        )
        return cls(
            arrow_table["term_id"].to_pylist(), arrow_table["term"].to_pylist(), weights
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per term, for storage."""
        columns = {
            "term_id": pa.array(self.term_ids, pa.int64()),
            "term": pa.array(self.terms, pa.string()),
            "weights": pa.array(list(self.weights), pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns))

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with a single `term` column."""
        return spark.createDataFrame(
            pa.table({"term": pa.array(self.terms, pa.string())})
        )

    @property
    def topics(self) -> int:
        """The number of topics."""
        return self.weights.shape[1]

    @property
    def probabilities(self) -> np.ndarray:
        """Each term's probability in each topic, as a matrix of shape (terms, topics)."""
        return self.weights / self.weights.sum(axis=0)

    def heaviest(self, count: int = TERMS_PER_TOPIC) -> np.ndarray:
        """Return the indices of each topic's top terms by weight; ties go to the lower term id."""
        return np.argsort(-self.weights.T, axis=1, kind="stable")[:, :count]

    def labels(self, count: int = TERMS_PER_TOPIC) -> list[str]:
        """Return a space-separated label of the top terms for each topic."""
        return [
            " ".join(self.terms[index] for index in indices)
            for indices in self.heaviest(count)
        ]


def _validate_model_size(num_terms: int, topics: int) -> None:
    if num_terms * topics > MAX_MODEL_WEIGHTS:
        raise ValueError(
            f"{num_terms} terms by {topics} topics exceed {MAX_MODEL_WEIGHTS} weights"
        )


def describe_topics(model_table: DataFrame, count: int = TERMS_PER_TOPIC) -> DataFrame:
    """Return each topic's top terms and probabilities as (topic, rank, term_id, term, weight)."""
    term_weights = model_table.select(
        "term_id", "term", F.posexplode("weights").alias("topic", "weight")
    )
    topic_totals = term_weights.groupBy("topic").agg(F.sum("weight").alias("total"))
    top_terms = top_per_group(
        term_weights, ["topic"], [F.desc("weight"), "term_id"], count
    )
    return top_terms.join(topic_totals, "topic").select(
        "topic",
        "rank",
        "term_id",
        "term",
        (F.col("weight") / F.col("total")).alias("weight"),
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to 0.02% via the asymptotic form at x + 2 and the recurrence."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))


def _variational_weights(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return unnormalised exp(E[log topic mixture]) under each document's variational posterior."""
    num_documents, _, num_topics = likelihoods.shape
    weights = np.ones((num_documents, num_topics))
    for _ in range(_E_STEP_ITERATIONS):
        gradients = (
            (counts / compute_term_probabilities(likelihoods, weights))[:, None, :]
            @ likelihoods
        )[:, 0, :]
        # Add an epsilon: with thousands of topics, a short document's weights would all underflow.
        weights = _exp_digamma(1 / num_topics + weights * gradients) + 1e-100
    return weights


def fit_lda(
    vectorized_df: DataFrame, terms: Sequence[str], settings: TopicSettings
) -> TopicModel:
    """Fit latent Dirichlet allocation to the materialized output of `add_count_vectors`.

    Uses incremental variational EM (Blei, Ng and Jordan, 2003; Neal and Hinton, 1998). Documents
    are split into disjoint mini-batches by a hash of their count vectors. Each iteration recomputes
    one batch's expected topic-term counts, and the model sums them over all batches. Every token
    therefore contributes equally, regardless of data size, cluster or row order. If there are no
    counts, all weights are equal.
    """
    _validate_model_size(len(terms), settings.topics)
    shape = (len(terms), settings.topics)
    num_batches = min(settings.slices, settings.iterations)
    batch_id = F.pmod(F.xxhash64("term_ids", "counts"), F.lit(num_batches))
    initial_weights = np.random.default_rng(settings.seed).exponential(
        _INITIAL_WEIGHT, shape
    )
    batch_counts = [initial_weights / num_batches] * num_batches
    for iteration in range(settings.iterations if terms else 0):
        model = TopicModel(range(len(terms)), terms, _TERM_PRIOR + sum(batch_counts))
        current_batch = iteration % num_batches
        documents = vectorized_df.filter(batch_id == current_batch)
        batch_counts[current_batch] = compute_topic_term_counts(
            documents, model.probabilities, _variational_weights
        )
    return TopicModel(range(len(terms)), terms, _TERM_PRIOR + sum(batch_counts))


class FitResult(NamedTuple):
    """A fitted model and its materialized training documents, including their count vectors."""

    model: TopicModel
    counted: DataFrame


def vectorize_corpus(
    documents: DataFrame, settings: TopicSettings, keep_tokens: bool = False
) -> tuple[list[str], DataFrame]:
    """Build a vocabulary and materialize count vectors. Reads the tokenized `documents` twice."""
    terms = collect_vocabulary_terms(
        documents, settings.vocabulary_size, settings.min_documents
    )
    log.info("vocabulary of %d terms: %s", len(terms), " ".join(terms))
    vectorized_df = add_count_vectors(documents, terms, settings.min_count)
    return terms, stored(vectorized_df if keep_tokens else vectorized_df.drop("tokens"))


def train_topic_model(
    documents: DataFrame, settings: TopicSettings, keep_tokens: bool = False
) -> FitResult:
    """Run `vectorize_corpus` and `fit_lda`, and log each topic's top terms with their ids."""
    terms, vectorized_df = vectorize_corpus(documents, settings, keep_tokens)
    model = fit_lda(vectorized_df, terms, settings)
    for topic, term_ids in enumerate(model.heaviest()):
        log.info(
            "topic %d: %s",
            topic,
            " ".join(f"{terms[term_id]}({term_id})" for term_id in term_ids),
        )
    return FitResult(model, vectorized_df)
