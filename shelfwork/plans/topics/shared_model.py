"""Apply, evaluate and update the libraries' shared topic model without a full retrain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.text import subject_keys
from shelfwork.operators.inference import (
    assign_topics,
    compute_expected_counts,
    infer_topics,
)
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.topic_model import TopicModel, describe_topics
from shelfwork.operators.vocabulary import (
    VOCABULARY_SIZE,
    collect_vocabulary_terms,
    add_count_vectors,
)
from shelfwork.plans.catalog.terms import read_bib_tokens
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.stages import JobFolder
from shelfwork.sources.tables import read_table

NUM_SHARED_TOPICS = 100

# Initial weight of a new term, as a fraction of the topic's mean weight.
_NEW_TERM_INITIAL_WEIGHT = 1e-3


def compute_coverage_by_library(bibs: DataFrame, model: TopicModel) -> DataFrame:
    """Compute the model's vocabulary coverage of `tokens` per library. Scans `bibs` twice."""
    by_library = add_count_vectors(bibs, model.terms).groupBy("library_code")
    counts = by_library.agg(
        F.count("*").alias("records"),
        F.sum(F.array_size("tokens")).alias("tokens"),
        F.sum("counted_tokens").alias("known_tokens"),
        F.count_if(F.col("counted_tokens") == 0).alias("untaggable"),
    )
    # Safe to broadcast: the model's size was validated on load.
    vocabulary = F.broadcast(model.vocabulary(bibs.sparkSession))
    oov_counts = (
        bibs.select("library_code", F.explode("tokens").alias("term"))
        .join(vocabulary, "term", "left_anti")
        .groupBy(F.col("library_code").alias("library"))
        .agg(F.count_distinct("term").alias("unknown_terms"))
    )
    return counts.join(
        oov_counts, F.equal_null("library_code", "library"), "left"
    ).select(
        "library_code",
        "records",
        "tokens",
        "known_tokens",
        F.coalesce("unknown_terms", F.lit(0)).alias("unknown_terms"),
        "untaggable",
        F.try_divide("known_tokens", "tokens").alias("coverage"),
    )


def coherence(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Compute each topic's UMass coherence (Mimno et al., 2011), averaged over its term pairs.

    Co-occurrences are counted only among each topic's top terms, so the number of counters is
    bounded by the model size rather than the corpus size.
    """
    top_terms = model.heaviest()
    topic, first, second = np.nonzero(
        np.triu(np.ones((model.topics, *[top_terms.shape[1]] * 2)))
    )
    # Pairing a term with itself gives its document frequency.
    term_pairs = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "topic": topic,
                "a": top_terms[topic, first],
                "b": top_terms[topic, second],
            }
        ),
        "topic int, a int, b int",
    )
    # Safe to broadcast: at most one row per term, and the model's size was validated on load.
    pairs_by_term = term_pairs.groupBy("a").agg(F.collect_set("b").alias("partners"))
    cooccurrences = checkpoint(
        add_count_vectors(documents, model.terms)
        .select("term_ids", F.explode_outer("term_ids").alias("a"))
        .join(F.broadcast(pairs_by_term), "a", "left")
        .select("a", F.explode(F.array_intersect("partners", "term_ids")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("together"))
    )
    doc_freqs = cooccurrences.filter(F.col("a") == F.col("b")).select(
        "a", F.col("together").alias("holders")
    )
    is_distinct_pair = F.col("a") != F.col("b")
    score = F.when(
        is_distinct_pair,
        F.ln((F.coalesce("together", F.lit(0)) + 1) / F.col("holders")),
    )
    topics = documents.sparkSession.range(model.topics).selectExpr("int(id) AS topic")
    return (
        topics.join(term_pairs, "topic", "left")
        .join(cooccurrences, ["a", "b"], "left")
        .join(doc_freqs, "a", "left")
        .groupBy("topic")
        .agg(
            F.count(score).alias("pairs"),
            F.avg(score).alias("coherence"),
            F.count_if(~is_distinct_pair & F.isnull("holders")).alias("unseen_terms"),
        )
    )


def build_subject_crosswalk(
    bibs: DataFrame, model: TopicModel, top_n: int = 5
) -> DataFrame:
    """Assign each record its best-fitting single topic and return each topic's top subjects."""
    assigned = assign_topics(add_count_vectors(bibs, model.terms), model)
    # Append a null sentinel subject to every record; its count is the topic's total record count.
    subjects = F.array_append(subject_keys("subjects"), F.lit(None).cast("string"))
    counts = checkpoint(
        assigned.filter(F.col("topic").isNotNull())
        .select("topic", F.explode(subjects).alias("subject"))
        .groupBy("topic", "subject")
        .agg(F.count("*").alias("records"))
    )
    topic_totals = (
        counts.filter(F.isnull("subject"))
        .drop("subject")
        .toDF("topic", "topic_records")
    )
    ranked = top_per_group(
        counts.dropna(), ["topic"], [F.desc("records"), "subject"], top_n
    )
    return ranked.select("topic", "rank", "subject", "records").join(
        topic_totals, "topic"
    )


def refresh_model(
    documents: DataFrame,
    model: TopicModel,
    max_drift: float = 0.25,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_documents: int = 2,
) -> TopicModel:
    """Apply one online update to the model from new tokenized documents, scanning them twice.

    Terms in the documents' vocabulary that are missing from the model are appended with new ids.
    They are initialized uniformly across topics, so co-occurring known terms determine their topic
    assignments. Each topic is then updated in proportion to its expected token counts, shifting at
    most `max_drift` of its probability mass. This keeps topic ids and term ids valid for documents
    that are already indexed.
    """
    known_terms = set(model.terms)
    candidate_terms = collect_vocabulary_terms(
        documents, vocabulary_size, min_documents
    )
    new_terms = [term for term in candidate_terms if term not in known_terms]
    next_id = max(model.term_ids, default=-1) + 1
    mean_weights = model.weights.mean(axis=0) if model.terms else np.ones(model.topics)
    initial_weights = np.tile(
        _NEW_TERM_INITIAL_WEIGHT * mean_weights, (len(new_terms), 1)
    )
    extended = TopicModel(
        [*model.term_ids, *range(next_id, next_id + len(new_terms))],
        [*model.terms, *new_terms],
        np.vstack([model.weights, initial_weights]),
    )

    expected_counts = compute_expected_counts(
        add_count_vectors(documents, extended.terms), extended
    )
    topic_mass = extended.weights.sum(axis=0)
    topic_tokens = expected_counts.sum(axis=0)
    max_update = topic_mass * max_drift / (1 - max_drift)
    weights = extended.weights + expected_counts * max_update / np.maximum(
        topic_tokens, max_update
    )
    return TopicModel(extended.term_ids, extended.terms, weights)


def compute_model_drift(
    spark: SparkSession, old: TopicModel, new: TopicModel
) -> DataFrame:
    """Report per-topic drift after `refresh_model`, for review before the model is published.

    `drift` is the fraction of probability mass that shifted, `new_term_share` is the fraction now
    assigned to new terms, and `kept_terms` is the number of label terms retained.
    """
    old_probs = np.zeros_like(new.weights)
    old_probs[: len(old.terms)] = old.probabilities
    new_probs = new.probabilities
    retained_counts = [
        len({*old_top} & {*new_top})
        for old_top, new_top in zip(old.heaviest(), new.heaviest(), strict=True)
    ]
    report = {
        "topic": np.arange(old.topics, dtype=np.int32),
        "drift": np.abs(new_probs - old_probs).sum(axis=0) / 2,
        "new_term_share": new_probs[len(old.terms) :].sum(axis=0),
        "kept_terms": pa.array(retained_counts, pa.int32()),
        "old_label": old.labels(),
        "new_label": new.labels(),
    }
    return spark.createDataFrame(pa.table(report))


def stage_refresh(documents: DataFrame, model: TopicModel, job: JobFolder) -> DataFrame:
    """Stage the refreshed model as `model` and its drift as `drift`; return the model table."""

    def build_refreshed_table() -> DataFrame:
        return refresh_model(checkpoint(documents.select("tokens")), model).to_table(
            job.spark
        )

    model_df = job.stage("model", build_refreshed_table)
    refreshed_model = TopicModel.from_table(model_df, model.topics)
    job.stage("drift", lambda: compute_model_drift(job.spark, model, refreshed_model))
    return model_df


def read_shared_model(spark: SparkSession, data_dir: str) -> TopicModel:
    """Load the shared topic model from the `saved_model` table."""
    return TopicModel.from_table(
        read_table(spark, data_dir, "saved_model"), NUM_SHARED_TOPICS
    )


def saved_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by weight for each topic in the shared model."""
    return describe_topics(read_table(spark, data_dir, "saved_model"))


def topic_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the topic mixture of every stored record using the shared model."""
    model = read_shared_model(spark, data_dir)
    vectorized = add_count_vectors(
        read_bib_tokens(spark, data_dir, "bib_id"), model.terms
    )
    known_tokens = F.col("counted_tokens").alias("known_tokens")
    return infer_topics(vectorized, model).select("bib_id", known_tokens, "mixture")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared model's vocabulary coverage per library, to decide when to retrain."""
    bibs = checkpoint(read_bib_tokens(spark, data_dir, "library_code"))
    return compute_coverage_by_library(bibs, read_shared_model(spark, data_dir))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shared topic by how often its top terms co-occur in the catalog."""
    return coherence(
        read_bib_tokens(spark, data_dir), read_shared_model(spark, data_dir)
    )


def topic_subject_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each shared topic to the five most frequent subject headings among its records."""
    bibs = read_bib_tokens(spark, data_dir, "subjects")
    return build_subject_crosswalk(bibs, read_shared_model(spark, data_dir))


def topic_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shared model with the stored records and their new terms, and save it.

    The result has the `saved_model` schema plus an `is_new` column that flags new terms.
    """
    model = read_shared_model(spark, data_dir)
    job = JobFolder(spark, new_scratch_path(spark, "refresh"))
    refreshed_df = stage_refresh(read_bib_tokens(spark, data_dir), model, job)
    return refreshed_df.withColumn(
        "is_new", F.col("term_id") > max(model.term_ids, default=-1)
    )


def topic_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each shared topic would drift if updated with the stored records."""
    model = read_shared_model(spark, data_dir)
    refreshed_model = refresh_model(checkpoint(read_bib_tokens(spark, data_dir)), model)
    return compute_model_drift(spark, model, refreshed_model)
