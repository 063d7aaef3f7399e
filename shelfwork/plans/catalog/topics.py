"""Catalog topic modelling, and the pipeline from MARCXML files to tagged search documents."""

import math
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.inference import (
    infer_topics,
    label_topics,
    log_likelihood,
    tag_columns,
)
from shelfwork.operators.rows import repartition_if_small
from shelfwork.operators.topic_model import (
    TopicModel,
    TopicSettings,
    vectorize_corpus,
    fit_lda,
)
from shelfwork.plans.catalog.load import build_bib_table
from shelfwork.plans.catalog.terms import read_bib_tokens, tokenize_bibs
from shelfwork.plans.topics.fitting import stage_model
from shelfwork.scratch import new_scratch_path
from shelfwork.sinks.bulk import BulkFolder, rows_to_actions
from shelfwork.sinks.stages import JobFolder, read_stage
from shelfwork.sources.marcxml import split_records
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table

CATALOG_TOPICS = TopicSettings(topics=100)
# Default index target for catalog records, in index/type format.
CATALOG_TARGET = "marc/record"

# Record identifier columns. A table has either a row id or a source file path.
RECORD_COLUMNS = ("bib_id", "file_path", "id")

_TAGGED_SCHEMA = ", ".join(
    [
        "id string, subjects array<string>, stop_removed array<string>",
        *(
            f"{name} struct<cluster_id:int,score:float,value:string>"
            for name in tag_columns()
        ),
    ]
)


def _get_record_columns(bibs: DataFrame) -> list[str]:
    return [name for name in RECORD_COLUMNS if name in bibs.columns]


def tag_records(vectorized: DataFrame, model: TopicModel) -> DataFrame:
    """Add the topic `mixture` and top four topics to records vectorized by `add_count_vectors`."""
    return label_topics(infer_topics(vectorized, model), model.labels())


def build_search_documents(tagged: DataFrame) -> DataFrame:
    """Select the fields to index for each tagged record: identifiers, subjects, tokens and tags."""
    tokens = F.col("tokens").alias("stop_removed")
    return tagged.select(
        *_get_record_columns(tagged), "subjects", tokens, *tag_columns()
    )


def index_with_topics(
    bibs: DataFrame,
    stop_words: Collection[str],
    job: JobFolder,
    target: str = CATALOG_TARGET,
    settings: TopicSettings = CATALOG_TOPICS,
) -> BulkFolder:
    """Fit a topic model to a bibliographic table and write one tagged document per record.

    The job writes the `tokens` stage, the `stage_model` stages and the `bulk` files.
    """
    id_cols = _get_record_columns(bibs)
    tokenized = tokenize_bibs(repartition_if_small(bibs), stop_words).select(
        *id_cols, "subjects", "tokens"
    )
    records = job.stage("tokens", lambda: tokenized)
    model, vectorized = stage_model(records, settings, job, keep_tokens=True)
    bulk = BulkFolder(job.spark, job / "bulk", target)
    documents = build_search_documents(tag_records(vectorized, model))
    bulk.send(rows_to_actions(documents), number=1)
    return bulk


def index_marcxml(
    records: DataFrame,
    stop_words: Collection[str],
    job: JobFolder,
    target: str = CATALOG_TARGET,
    settings: TopicSettings = CATALOG_TOPICS,
) -> BulkFolder:
    """Stage (file_path, marcxml) rows as `bibs` and run `index_with_topics` in one restartable job."""
    bibs = job.stage("bibs", lambda: build_bib_table(records))
    return index_with_topics(bibs, stop_words, job, target, settings)


def compare_topic_counts(
    documents: DataFrame,
    key_col: str,
    topic_counts: Sequence[int] = (10, 25, 50, 100),
    held_out_percent: int = 20,
    settings: TopicSettings = CATALOG_TOPICS,
) -> DataFrame:
    """Fit one model per topic count on the same training split and compute held-out perplexity.

    The split is determined by a hash of `key_col`. `chosen` marks the model with the lowest
    perplexity, or the one with the fewest topics if there is too little text to compare them.
    """
    spark = documents.sparkSession
    terms, vectorized = vectorize_corpus(documents.select(key_col, "tokens"), settings)
    vectorized = vectorized.filter(F.col("counted_tokens") > 0)
    hash_bucket = F.pmod(F.xxhash64(key_col, F.lit(settings.seed)), F.lit(100))
    record_count, min_bucket = vectorized.agg(F.count("*"), F.min(hash_bucket)).first()
    # Hold out at least one record, even for very small tables.
    is_held_out = hash_bucket <= max(held_out_percent - 1, min_bucket or 0)

    def evaluate(num_topics: int) -> Row:
        training = vectorized.filter(~is_held_out)
        model = fit_lda(training, terms, replace(settings, topics=num_topics))
        mean_log_likelihood = F.try_divide(
            F.sum("log_likelihood"), F.sum("counted_tokens")
        )
        scored = log_likelihood(vectorized.filter(is_held_out), model)
        return scored.agg(F.count("*"), F.round(F.exp(-mean_log_likelihood), 6)).first()

    # Each fit is a long series of short Spark jobs, so run fits concurrently to saturate the cluster.
    with ThreadPoolExecutor(len(topic_counts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(evaluate), k)
            for k in topic_counts
        ]
    held_out_counts, perplexities = zip(
        *(future.result() for future in futures), strict=True
    )
    _, best_num_topics = min(
        zip((value or math.inf for value in perplexities), topic_counts, strict=True)
    )
    comparison = {
        "topics": pa.array(topic_counts, pa.int32()),
        "records": [record_count] * len(topic_counts),
        "held_out": held_out_counts,
        "perplexity": pa.array(perplexities, pa.float64()),
        "chosen": [num_topics == best_num_topics for num_topics in topic_counts],
    }
    return spark.createDataFrame(pa.table(comparison))


def _read_indexed_records(bulk: BulkFolder, id_schema: str) -> DataFrame:
    documents = bulk.documents(f"{id_schema}, {_TAGGED_SCHEMA}")
    tag_cols = tag_columns()
    is_tagged = F.col(tag_cols[0]).isNotNull().alias("tagged")
    return documents.select(*documents.drop(*tag_cols).columns, is_tagged, *tag_cols)


def catalog_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 100-topic catalog model, and return the top terms of each saved topic."""
    job = JobFolder(spark, new_scratch_path(spark, "catalog-model"))
    stage_model(read_bib_tokens(spark, data_dir), CATALOG_TOPICS, job)
    return read_stage(spark, job / "topics")


def catalog_topics_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-topic model to the stored catalog and index each record with its top four topics."""
    bulk = index_with_topics(
        read_table(spark, data_dir, "stored_bibs"),
        read_stop_words(spark, data_dir, "catalog"),
        JobFolder(spark, new_scratch_path(spark, "catalog-topics")),
    )
    return _read_indexed_records(bulk, "bib_id bigint")


def marc_files_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog pipeline from source MARCXML files to topic-tagged search documents."""
    bulk = index_marcxml(
        split_records(
            read_table(spark, data_dir, "marc_files").select("file_path", "content")
        ),
        read_stop_words(spark, data_dir, "catalog"),
        JobFolder(spark, new_scratch_path(spark, "catalog")),
    )
    return _read_indexed_records(bulk, "file_path string")


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of topics (10, 25, 50 or 100) by held-out perplexity."""
    return compare_topic_counts(read_bib_tokens(spark, data_dir, "bib_id"), "bib_id")
