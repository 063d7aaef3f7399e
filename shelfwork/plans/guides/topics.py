"""Guide page topic modelling, and the pipeline from a page manifest to fitted topics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.mixtures import best_topic, topic_label
from shelfwork.operators.inference import infer_topics, compute_mean_mixtures
from shelfwork.operators.topic_model import TopicModel, TopicSettings, train_topic_model
from shelfwork.plans.guides.fetch import stage_page_text
from shelfwork.plans.guides.terms import MIN_COUNT, tokenize_pages, read_page_tokens
from shelfwork.plans.guides.text import GUIDE_LAYOUT, PageLayout, extract_page_words
from shelfwork.plans.topics.fitting import stage_model
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.stages import JobFolder, read_stage
from shelfwork.sources.manifest import parse_manifest
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table
from shelfwork.sources.web import FETCH_COLUMNS, LiveWeb

GUIDE_TOPICS = TopicSettings(topics=10, iterations=15, min_count=MIN_COUNT)

# Identifier columns for a fetched page. A page has either a fetch id or a manifest line id.
PAGE_COLUMNS = ("fetch_id", "line_id", "guide_id", "guide_name", "page_id", "page_name")


def _get_page_columns(pages: DataFrame) -> list[str]:
    return [name for name in PAGE_COLUMNS if name in pages.columns]


def infer_page_mixtures(pages: DataFrame, model: TopicModel) -> DataFrame:
    """Return each vectorized page's `counted_tokens`, `mixture`, `best_topic` and that topic's terms."""
    inferred = infer_topics(pages, model)
    return inferred.withColumn("best_topic", best_topic("mixture")).select(
        *_get_page_columns(pages),
        "counted_tokens",
        "mixture",
        "best_topic",
        topic_label("best_topic", model.labels()).alias("best_terms"),
    )


def fit_page_topics(
    texts: DataFrame,
    stop_words: Collection[str],
    job: JobFolder,
    settings: TopicSettings = GUIDE_TOPICS,
) -> DataFrame:
    """Fit a topic model to the pages' `words` and return the result of `infer_page_mixtures`.

    Pages with a null in any column are dropped first. `FETCH_COLUMNS` are excluded from this check
    because a successful fetch has a null error. The job writes the `tokens` stage, the
    `stage_model` stages and the `mixtures` stage.
    """
    id_cols = _get_page_columns(texts)
    pages = job.stage(
        "tokens",
        lambda: tokenize_pages(texts.drop(*FETCH_COLUMNS), stop_words, *id_cols),
    )
    model, vectorized = stage_model(pages, settings, job)
    return job.stage("mixtures", lambda: infer_page_mixtures(vectorized, model))


def fit_manifest_topics(
    manifest: DataFrame,
    source: LiveWeb | DataFrame,
    stop_words: Collection[str],
    job: JobFolder,
    settings: TopicSettings = GUIDE_TOPICS,
    layout: PageLayout = GUIDE_LAYOUT,
) -> DataFrame:
    """Run `stage_page_text` and `fit_page_topics` as one restartable job."""
    return fit_page_topics(
        stage_page_text(manifest, source, job, layout), stop_words, job, settings
    )


def build_guide_profiles(
    pages: DataFrame, settings: TopicSettings = GUIDE_TOPICS
) -> DataFrame:
    """Fit a topic model to tokenized pages and average their topic mixtures per guide."""
    model, vectorized = train_topic_model(pages, settings)
    return compute_mean_mixtures(vectorized, model, "guide_id").withColumnRenamed(
        "documents", "pages"
    )


def guide_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 10-topic model to the guide pages and infer each page's topic mixture."""
    texts = extract_page_words(read_table(spark, data_dir, "guide_pages"))
    job = JobFolder(spark, new_scratch_path(spark, "guide-topics"))
    return fit_page_topics(texts, read_stop_words(spark, data_dir, "guides"), job)


def guide_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page topic mixtures by guide to show which topics each guide covers."""
    return build_guide_profiles(
        checkpoint(read_page_tokens(spark, data_dir, "guide_id"))
    )


def manifest_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the guide pipeline from the page manifest to ten topics and their top terms."""
    job = JobFolder(spark, new_scratch_path(spark, "guides"))
    mixtures = fit_manifest_topics(
        parse_manifest(read_table(spark, data_dir, "manifest_lines")),
        read_table(spark, data_dir, "web_responses"),
        read_stop_words(spark, data_dir, "guides"),
        job,
    )
    corpus_stats = {
        "pages": mixtures.agg(F.count("*")).scalar(),
        "counted_tokens": mixtures.agg(F.sum("counted_tokens")).scalar(),
    }
    return read_stage(spark, job / "topics").withColumns(corpus_stats)
