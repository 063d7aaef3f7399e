"""Streaming jobs for catalog ingestion, vocabulary updates and topic tagging."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.inference import infer_topics, label_topics, tag_columns
from shelfwork.operators.topic_model import TopicModel
from shelfwork.operators.vocabulary import (
    VOCABULARY_SIZE,
    add_count_vectors,
    get_top_terms,
    aggregate_term_counts,
)
from shelfwork.plans.catalog.load import build_bib_table
from shelfwork.plans.catalog.terms import tokenize_bibs
from shelfwork.plans.catalog.topics import CATALOG_TARGET, build_search_documents
from shelfwork.plans.topics.shared_model import read_shared_model
from shelfwork.scratch import new_scratch_path, workspace
from shelfwork.sinks.bulk import BulkFolder, rows_to_actions
from shelfwork.sinks.delivery import Delivery, SearchCluster
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.sinks.stages import AppendOnlyTable
from shelfwork.sources.folders import LISTING_SCHEMA, list_folder
from shelfwork.sources.marcxml import (
    SPLIT_BYTES,
    is_export,
    read_exports,
    split_records,
)
from shelfwork.sources.stop_words import read_stop_words
from shelfwork.sources.tables import read_table
from shelfwork.streaming.running import for_each_batch, run_periodically, replay


class CatalogLoader:
    """Appends records from incoming files to the `bibs` table and quarantines invalid ones.

    For a given output, use either a stream of file contents (`start`) or a directory (`follow`).
    """

    _SCHEMA = (
        "file_path string, library_code string, delivered_at timestamp, id string, marc string, "
        "titles array<string>, subjects array<string>, notes array<string>, all_text array<string>"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.bibs = AppendOnlyTable(spark, f"{output}/bibs", self._SCHEMA)
        self.claimed = AppendOnlyTable(spark, f"{output}/files", LISTING_SCHEMA)

    def start(
        self, marc_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream with the `marc_files` schema."""

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.bibs.append(build_bib_table(split_records(batch_df)), batch_id)

        return for_each_batch(marc_files, load_batch, self.output, interval)

    def follow(
        self, folder: str, interval: str | None = None, split_bytes: int = SPLIT_BYTES
    ) -> StreamingQuery:
        """Ingest each export that lands in `folder` exactly once, regardless of size or age.

        Each part's file list is persisted before its records, so a restarted job loads the same
        files. As with any Spark file stream, files must be placed in the directory atomically.
        """

        def load_new_files() -> None:
            with workspace(self.spark) as materialize:
                listing = list_folder(self.spark, folder)
                exports = listing.filter(is_export("file_path") & (F.col("length") > 0))
                if (
                    new_files := materialize(
                        exports.join(self.claimed.read(), "file_path", "left_anti")
                    )
                ).rows:
                    self.claimed.append(new_files.table)
            for part in sorted(set(self.claimed.parts()) - set(self.bibs.parts())):
                records = read_exports(self.claimed.read(part), split_bytes)
                self.bibs.append(build_bib_table(records), part)

        return run_periodically(self.spark, load_new_files, interval)

    def read(self) -> DataFrame:
        """Return the records loaded so far, as produced by `build_bib_table`."""
        return self.bibs.read()


def _merge_term_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("first_seen_at").alias("first_seen_at"),
    )


class IncrementalVocabulary:
    """Maintains running totals for all terms, since a rare term may become frequent later."""

    def __init__(self, spark: SparkSession, output: str, stop_words: Collection[str]):
        self.output = output
        self.stop_words = stop_words
        schema = (
            "term string, occurrences bigint, documents bigint, first_seen_at timestamp"
        )
        self.totals = MergeOnReadTable(
            spark, f"{output}/totals", schema, _merge_term_totals
        )

    def start(self, bibs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the `stored_bibs` schema."""
        tokens = tokenize_bibs(bibs, self.stop_words).select("tokens", "loaded_at")
        return for_each_batch(tokens, self._add_totals, self.output, interval)

    def _add_totals(self, tokens: DataFrame, batch_id: int) -> None:
        self.totals.merge(
            aggregate_term_counts(tokens, first_seen_at=F.min("loaded_at")), batch_id
        )

    def read(self, size: int = VOCABULARY_SIZE) -> DataFrame:
        """Return the most frequent terms so far: (term, occurrences, records, first_seen_at)."""
        return get_top_terms(self.totals.read(), size).withColumnRenamed(
            "documents", "records"
        )


class TopicTagger:
    """Tags incoming records with a fixed model and writes the `mixtures` table and `bulk` files.

    If `cluster` is set, each batch is also posted to it.
    """

    _SCHEMA = (
        "bib_id bigint, id string, subjects array<string>, tokens array<string>, "
        "counted_tokens bigint, mixture array<double>"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: TopicModel,
        stop_words: Collection[str],
        target: str = CATALOG_TARGET,
        cluster: SearchCluster | None = None,
    ):
        self.output = output
        self.cluster = cluster
        self.model = model
        self.stop_words = stop_words
        self.mixtures = AppendOnlyTable(spark, f"{output}/mixtures", self._SCHEMA)
        self.bulk = BulkFolder(spark, f"{output}/bulk", target)

    def start(self, bibs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the `stored_bibs` schema."""
        vectorized = add_count_vectors(
            tokenize_bibs(bibs, self.stop_words), self.model.terms
        )
        inferred = infer_topics(vectorized, self.model).select(
            "bib_id", "id", "subjects", "tokens", "counted_tokens", "mixture"
        )
        return for_each_batch(inferred, self._index, self.output, interval)

    def _index(self, inferred: DataFrame, batch_id: int) -> None:
        self.mixtures.append(inferred, batch_id)
        tagged = label_topics(self.mixtures.read(batch_id), self.model.labels())
        self.bulk.send(rows_to_actions(build_search_documents(tagged)), batch_id)
        if self.cluster is not None:
            Delivery(self.bulk, self.output).post(batch_id, self.cluster)

    def read(self) -> DataFrame:
        """Return the records tagged so far, with `known_tokens`, `mixture` and four tag columns."""
        known_tokens = F.col("counted_tokens").alias("known_tokens")
        tagged = label_topics(self.mixtures.read(), self.model.labels())
        return tagged.select("bib_id", "id", known_tokens, "mixture", *tag_columns())


def stream_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream MARCXML exports from the landing directory into the bibliographic table."""
    loader = CatalogLoader(spark, new_scratch_path(spark, "catalog-stream"))
    loader.start(replay(spark, data_dir, "marc_files")).awaitTermination()
    return loader.read().drop("marc", "all_text")


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog vocabulary incrementally and flag which terms are in the shared model."""
    stop_words = read_stop_words(spark, data_dir, "catalog")
    vocabulary = IncrementalVocabulary(
        spark, new_scratch_path(spark, "vocabulary"), stop_words
    )
    vocabulary.start(replay(spark, data_dir, "stored_bibs")).awaitTermination()
    model_terms = read_table(spark, data_dir, "saved_model").select(
        "term", F.lit(True).alias("in_saved_model")
    )
    return (
        vocabulary.read()
        .join(model_terms, "term", "left")
        .fillna({"in_saved_model": False})
    )


def stream_topic_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag newly loaded records with the shared model and index them as they arrive."""
    tagger = TopicTagger(
        spark,
        new_scratch_path(spark, "tagging"),
        read_shared_model(spark, data_dir),
        read_stop_words(spark, data_dir, "catalog"),
    )
    tagger.start(replay(spark, data_dir, "stored_bibs")).awaitTermination()
    return tagger.read()
