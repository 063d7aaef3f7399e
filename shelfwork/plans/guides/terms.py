"""Vocabulary building, boilerplate detection and keyword extraction for guide pages."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.text import remove_stop_words, tokenize
from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import top_per_group
from shelfwork.operators.rows import drop_null_rows
from shelfwork.operators.vocabulary import (
    build_vocabulary,
    collect_vocabulary_terms,
    add_count_vectors,
)
from shelfwork.plans.guides.text import extract_page_words
from shelfwork.scratch import checkpoint
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

# Minimum term frequency per page. Boosted subject terms always reach it; a boosted description
# term needs one more occurrence.
MIN_COUNT = 10


def tokenize_pages(
    texts: DataFrame, stop_words: Collection[str], *keep_cols: str
) -> DataFrame:
    """Drop pages with a null in any column and tokenize `words`, returning `keep_cols` and `tokens`."""
    tokens = remove_stop_words(tokenize("words", "whitespace"), stop_words)
    return drop_null_rows(texts).select(*keep_cols, tokens.alias("tokens"))


def find_boilerplate_terms(pages: DataFrame, min_percent: int = 80) -> DataFrame:
    """Find terms that appear in at least `min_percent` percent of a site's guides.

    Sites with fewer than two guides are skipped, since the percentage is meaningless for them.
    `pages` must have (site, guide_id, tokens) and is read twice.
    """
    site_counts = pages.groupBy("site").agg(
        F.count_distinct("guide_id").alias("site_guides")
    )
    term_counts = (
        pages.select("site", "guide_id", F.explode("tokens").alias("term"))
        .groupBy("site", "term")
        .agg(
            F.count_distinct("guide_id").alias("guides"),
            F.count("*").alias("occurrences"),
        )
    )
    return (
        lookup(term_counts, site_counts.filter(F.col("site_guides") >= 2), ["site"])
        .filter(F.col("guides") * 100 >= F.col("site_guides") * min_percent)
        .select("site", "term", "guides", "site_guides", "occurrences")
    )


def extract_keywords(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` terms of each guide, ranked by TF-IDF.

    `pages` must have (guide_id, tokens) and is read twice.
    """
    total_guides = pages.agg(F.count_distinct("guide_id")).scalar()
    term_frequencies = checkpoint(
        pages.select("guide_id", F.explode("tokens").alias("term"))
        .groupBy("guide_id", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    document_frequencies = term_frequencies.groupBy("term").agg(
        F.count("*").alias("guides")
    )
    tf_idf = F.col("occurrences") * F.ln((total_guides + 1) / (F.col("guides") + 1))
    scored = lookup(term_frequencies, document_frequencies, ["term"]).withColumn(
        "score", tf_idf
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    ranked = top_per_group(
        scored, ["guide_id"], [F.round("score", 9).desc(), "term"], top_n
    )
    return ranked.select("guide_id", "rank", "term", "occurrences", "guides", "score")


def read_page_tokens(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    """Read the `guide_pages` table, extract each page's words and apply `tokenize_pages`."""
    texts = extract_page_words(read_table(spark, data_dir, "guide_pages"))
    return tokenize_pages(texts, read_stop_words(spark, data_dir, "guides"), *keep_cols)


def guide_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the guide pages, remove stop words and build the 1,000-term vocabulary."""
    vocabulary = build_vocabulary(read_page_tokens(spark, data_dir))
    return vocabulary.withColumnRenamed("documents", "pages")


def guide_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each guide page to a sparse count vector, with a minimum term frequency of ten."""
    pages = checkpoint(read_page_tokens(spark, data_dir, "fetch_id"))
    return add_count_vectors(pages, collect_vocabulary_terms(pages), MIN_COUNT).select(
        "fetch_id",
        F.array_size("tokens").cast("bigint").alias("tokens"),
        "term_ids",
        "counts",
    )


def guide_stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's boilerplate terms as candidates for a site-specific stop word list."""
    return find_boilerplate_terms(
        checkpoint(read_page_tokens(spark, data_dir, "site", "guide_id"))
    )


def guide_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive terms of each guide by TF-IDF."""
    return extract_keywords(checkpoint(read_page_tokens(spark, data_dir, "guide_id")))
