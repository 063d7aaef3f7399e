"""Tokenization, vocabulary and term statistics for bibliographic records."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.functions.text import join_text, remove_stop_words, tokenize
from shelfwork.operators.rows import repartition_if_small
from shelfwork.operators.vocabulary import (
    build_vocabulary,
    collect_vocabulary_terms,
    add_count_vectors,
)
from shelfwork.scratch import checkpoint
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

# Pre-aggregate the per-task sketches into this many groups so no single task merges them all.
_SKETCH_GROUPS = 64


def tokenize_bibs(bibs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `text` (the concatenated titles, subjects and notes), `words` and `tokens` columns.

    `words` is the tokenized text, and `tokens` is `words` with stop words removed.
    """
    return (
        bibs.withColumn("text", join_text("titles", "subjects", "notes"))
        .withColumn("words", tokenize("text"))
        .withColumn("tokens", remove_stop_words("words", stop_words))
    )


def estimate_frequent_terms(documents: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find terms with a relative frequency of at least 1 / `one_in_n`, using fixed-size sketches.

    With 20 counters per possible result, an estimate is too high by at most 0.14 times the
    threshold and too low by at most 0.27 times. Filtering at 0.7 times the threshold therefore
    gives no false negatives, and no false positives below half the threshold.
    """
    num_counters = 20 * one_in_n
    sketch_group = F.spark_partition_id() % _SKETCH_GROUPS
    sketches = checkpoint(
        documents.select(
            sketch_group.alias("group"), F.explode_outer("tokens").alias("term")
        )
        .dropna()
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(term, {num_counters}, {num_counters})").alias(
                "estimates"
            ),
            F.count("*").alias("tokens"),
        )
    )
    return (
        sketches.select(F.inline("estimates").alias("term", "estimate"))
        .groupBy("term")
        .agg(F.sum("estimate").alias("occurrences"))
        .withColumn("total_tokens", sketches.agg(F.sum("tokens")).scalar())
        .filter(F.col("occurrences") >= 0.7 * F.col("total_tokens") / one_in_n)
    )


def compute_record_length_stats(
    bibs: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute each library's record count and the maximum and percentiles of tokens per record.

    Lengths are small integers, so a histogram is both exact and smaller than a sketch.
    """
    length = F.array_size("tokens").cast("bigint").alias("length")
    histogram = bibs.groupBy("library_code", length).agg(F.count("*").alias("records"))
    library_window = Window.partitionBy("library_code")
    cumulative_count = F.sum("records").over(library_window.orderBy("length"))
    percentile_cols = (
        F.min(F.when(F.col("percent") >= percentile, F.col("length"))).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return (
        histogram.withColumn(
            "percent", 100 * cumulative_count / F.sum("records").over(library_window)
        )
        .groupBy("library_code")
        .agg(
            F.sum("records").alias("records"),
            F.max("length").alias("longest"),
            *percentile_cols,
        )
    )


def read_bib_tokens(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    """Read and tokenize the `stored_bibs` table, returning `keep_cols` and `tokens`."""
    bibs = repartition_if_small(read_table(spark, data_dir, "stored_bibs"))
    return tokenize_bibs(bibs, read_stop_words(spark, data_dir, "catalog")).select(
        *keep_cols, "tokens"
    )


def catalog_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each stored record's text arrays, tokenize the text and remove stop words."""
    return read_bib_tokens(spark, data_dir, "bib_id", "text", "words").select(
        "bib_id",
        F.col("text").alias("all_text"),
        F.array_size("words").cast("bigint").alias("word_count"),
        F.col("tokens").alias("stop_removed"),
    )


def catalog_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the 1,000 most frequent terms in the stored catalog."""
    vocabulary = build_vocabulary(read_bib_tokens(spark, data_dir))
    return vocabulary.withColumnRenamed("documents", "records")


def catalog_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored record to a sparse count vector over the catalog vocabulary."""
    bibs = read_bib_tokens(spark, data_dir, "bib_id")
    return add_count_vectors(bibs, collect_vocabulary_terms(bibs)).select(
        "bib_id", "term_ids", "counts"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the catalog's most frequent terms to find stop word candidates."""
    return estimate_frequent_terms(read_bib_tokens(spark, data_dir))


def approx_record_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record lengths to find libraries whose records are too short for topic tagging."""
    return compute_record_length_stats(read_bib_tokens(spark, data_dir, "library_code"))
