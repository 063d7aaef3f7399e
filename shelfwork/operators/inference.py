"""Apply a topic model to document term counts and convert topic mixtures to labelled tags.

Documents are not shuffled: the model is broadcast, and each document's result depends only on its
own counts. Newly fitted and stored models are applied the same way, so records tagged later are
consistent with those tagged at training time.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.mixtures import top_topics, topic_label
from shelfwork.operators.count_blocks import (
    to_list_array,
    compute_topic_term_counts,
    iter_padded_blocks,
    compute_term_probabilities,
)
from shelfwork.operators.topic_model import TopicModel

TAGS_PER_RECORD = 4

# A mixture has converged once its per-token log-likelihood is provably this close to the optimum.
_TOLERANCE = 0.01
_MAX_STEPS = 1000
# Smoothing pseudocount, split evenly across topics to keep every weight above zero.
_PRIOR_TOKENS = 0.05


def _estimate_mixtures(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate mixtures by expectation maximization for a (documents, terms, topics) block.

    The log-likelihood is concave in the mixture, so the log of the largest gradient component
    bounds the remaining improvement. Each document stops once that bound is within tolerance.
    """
    num_docs, _, num_topics = likelihoods.shape
    mixtures = np.full((num_docs, num_topics), 1 / num_topics)
    active = np.arange(num_docs)
    term_freqs = counts / counts.sum(axis=1, keepdims=True)
    for _ in range(_MAX_STEPS):
        term_probs = compute_term_probabilities(likelihoods, mixtures[active])
        gradients = ((term_freqs / term_probs)[:, None, :] @ likelihoods)[:, 0, :]
        mixtures[active] *= gradients
        unconverged = gradients.max(axis=1) > np.exp(_TOLERANCE)
        if not unconverged.any():
            break
        if not unconverged.all():
            active = active[unconverged]
            term_freqs = term_freqs[unconverged]
            likelihoods = likelihoods[unconverged]
    num_tokens = counts.sum(axis=1, keepdims=True)
    return (mixtures * num_tokens + _PRIOR_TOKENS / num_topics) / (
        num_tokens + _PRIOR_TOKENS
    )


def infer_topics(counts_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add each document's best-fitting topic `mixture`, or all zeros if it has no term counts."""
    probabilities_bc = counts_df.sparkSession.sparkContext.broadcast(
        model.probabilities
    )
    num_topics = model.topics

    def infer_mixtures(term_ids: pa.Array, counts: pa.Array) -> pa.Array:
        result = np.zeros((len(term_ids), num_topics))
        for rows, ids, block_counts in iter_padded_blocks(term_ids, counts, num_topics):
            result[rows] = _estimate_mixtures(probabilities_bc.value[ids], block_counts)
        return to_list_array(result)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and run it twice.
    infer_udf = F.arrow_udf(infer_mixtures, "array<double>").asNondeterministic()
    return counts_df.withColumn("mixture", infer_udf("term_ids", "counts"))


def compute_mean_mixtures(
    counts_df: DataFrame, model: TopicModel, group_col: str
) -> DataFrame:
    """Average the topic mixtures in each group, ignoring documents with no term counts.

    Returns one row per group and topic, with columns (`group_col`, topic, documents, weight, terms).
    """
    mixtures = infer_topics(counts_df, model).filter(F.array_max("mixture") > 0)
    # Average as decimals so the result doesn't depend on summation order.
    mean = F.avg(F.col("weight").cast("decimal(18,17)")).cast("double")
    return (
        mixtures.select(group_col, F.posexplode("mixture").alias("topic", "weight"))
        .groupBy(group_col, "topic")
        .agg(F.count("*").alias("documents"), mean.alias("weight"))
        .withColumn("terms", topic_label("topic", model.labels()))
    )


def log_likelihood(counts_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add the `log_likelihood` of each document's term counts under its inferred mixture."""
    probabilities_bc = counts_df.sparkSession.sparkContext.broadcast(
        model.probabilities
    )
    num_topics = model.topics

    def score_documents(term_ids: pa.Array, counts: pa.Array) -> pa.Array:
        result = np.zeros(len(term_ids))
        for rows, ids, block_counts in iter_padded_blocks(term_ids, counts, num_topics):
            likelihoods = probabilities_bc.value[ids]
            term_probs = compute_term_probabilities(
                likelihoods, _estimate_mixtures(likelihoods, block_counts)
            )
            result[rows] = (block_counts * np.log(term_probs)).sum(axis=1)
        return pa.array(result)

    return counts_df.withColumn(
        "log_likelihood", F.arrow_udf(score_documents, "double")("term_ids", "counts")
    )


def assign_topics(counts_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add each document's maximum-likelihood `topic`, or null if it has no term counts.

    Log-likelihoods are rounded to nine decimal places, and ties go to the higher topic number.
    """
    log_probabilities_bc = counts_df.sparkSession.sparkContext.broadcast(
        np.log(model.probabilities)
    )
    num_topics = model.topics

    def predict_topics(term_ids: pa.Array, counts: pa.Array) -> pa.Array:
        scores = np.zeros((len(term_ids), num_topics))
        for rows, ids, block_counts in iter_padded_blocks(term_ids, counts, num_topics):
            scores[rows] = (block_counts[:, None, :] @ log_probabilities_bc.value[ids])[
                :, 0, :
            ]
        best_topics = num_topics - 1 - scores.round(9)[:, ::-1].argmax(axis=1)
        return pa.array(
            best_topics, pa.int32(), mask=term_ids.value_lengths().to_numpy() == 0
        )

    predict_udf = F.arrow_udf(predict_topics, "int").asNondeterministic()
    return counts_df.withColumn("topic", predict_udf("term_ids", "counts"))


def compute_expected_counts(counts_df: DataFrame, model: TopicModel) -> np.ndarray:
    """Return expected token counts per term and topic, in the same shape as the model weights."""
    return compute_topic_term_counts(counts_df, model.probabilities, _estimate_mixtures)


def tag_columns(num_tags: int = TAGS_PER_RECORD) -> list[str]:
    """Return the tag column names by descending topic weight: `topic_3` is the top one of four."""
    return [f"topic_{index}" for index in reversed(range(num_tags))]


def label_topics(
    df: DataFrame,
    labels: Sequence[str],
    num_tags: int = TAGS_PER_RECORD,
    mixture: Column | str = "mixture",
) -> DataFrame:
    """Add the `tag_columns`: one (cluster_id, score, value) struct per top topic of `mixture`.

    A tag is null if the mixture is null, is all zeros or has too few topics to fill it.
    """
    ranked = df.withColumn("_leading", top_topics(mixture, num_tags))
    tags = {}
    for rank, name in enumerate(tag_columns(num_tags)):
        ranked_topic = F.get("_leading", rank)
        tag = F.struct(
            ranked_topic["topic"].alias("cluster_id"),
            ranked_topic["score"].cast("float").alias("score"),
            topic_label(ranked_topic["topic"], labels).alias("value"),
        )
        tags[name] = F.when(ranked_topic.isNotNull(), tag)
    return ranked.withColumns(tags).drop("_leading")
