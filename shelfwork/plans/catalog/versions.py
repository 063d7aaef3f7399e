"""Deduplicate a union catalog feed to its current records and match records for the same work.

Records are keyed by library code and that library's control number. The latest export wins, so a
late-arriving older version neither overwrites a newer one nor restores a deleted record.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc import (
    cleaned_text_lists,
    is_deleted,
    marc_control,
    subfield_values,
)
from shelfwork.functions.text import is_non_empty, trim_white_space
from shelfwork.operators.components import connected_components
from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import latest_per_key
from shelfwork.operators.rows import split_into_batches
from shelfwork.plans.catalog.load import parse_records
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.sinks.stages import filter_accepted, build_quarantine_column
from shelfwork.sources.tables import read_table

# Placeholder values that catalogs use for a missing system number.
PLACEHOLDER_NUMBERS = ("(UNX)0",)


def extract_bib_versions(feed: DataFrame, *fields: Column) -> DataFrame:
    """Extract each row's key, ordering columns, `deleted` flag and the given `fields` of its `record`.

    Rows that cannot be parsed or have an incomplete key are flagged for quarantine with a reason.
    """
    record = F.col("record")
    quarantine_reason = (
        F.when(record.isNull(), "unreadable")
        .when(F.isnull("library_code"), "no_library")
        .when(~is_non_empty(marc_control(record)), "no_id")
    )
    return parse_records(feed).select(
        "library_code",
        marc_control(record).alias("id"),
        "entry_id",
        "exported_at",
        is_deleted(record).alias("deleted"),
        *fields,
        build_quarantine_column(quarantine_reason, "marcxml"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["library_code", "id"], ["exported_at", "entry_id"])


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("deleted")).drop("deleted")


def get_current_bibs(feed: DataFrame, *fields: Column) -> DataFrame:
    """Return the latest valid `extract_bib_versions` row per key, excluding deleted records."""
    return _drop_deleted(
        _get_latest_versions(filter_accepted(extract_bib_versions(feed, *fields)))
    )


class CatalogStore:
    """A merge-on-read table of current records with their cleaned text arrays."""

    _SCHEMA = (
        "library_code string, id string, entry_id bigint, exported_at timestamp, deleted boolean, "
        "titles array<string>, subjects array<string>, notes array<string>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(spark, path, self._SCHEMA, _get_latest_versions)

    def merge(self, feed: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of upserts and deletes. Merges are idempotent and order-independent."""
        versions = extract_bib_versions(feed, *cleaned_text_lists(F.col("record")))
        return self.table.fold_and_merge(versions, batch_id)

    def read(self) -> DataFrame:
        """Return the current records, excluding deleted ones."""
        return _drop_deleted(self.table.read())


def find_match_groups(
    feed: DataFrame, placeholders: Collection[str] = PLACEHOLDER_NUMBERS
) -> DataFrame:
    """Group current records into connected components linked by shared 035 $a system numbers.

    Returns (entry_id, group_id, group_size, libraries); `group_id` is the group's minimum `entry_id`.
    """
    trimmed = F.transform(
        subfield_values(F.col("record"), ["035"], "a"),
        lambda number: trim_white_space(number),
    )
    system_numbers = F.array_except(trimmed, F.lit(["", *placeholders])).alias(
        "numbers"
    )
    records = checkpoint(
        get_current_bibs(feed, system_numbers).select(
            "entry_id", "library_code", "numbers"
        )
    )

    # Link records that share a number to their minimum entry id, which connects them with one edge each.
    entry_numbers = records.select(
        F.col("entry_id").alias("a"), F.explode("numbers").alias("number")
    )
    min_entry_ids = entry_numbers.groupBy("number").agg(
        F.min("a").alias("b"), F.count("*").alias("all")
    )
    edges = lookup(
        entry_numbers, min_entry_ids.filter(F.col("all") > 1).drop("all"), ["number"]
    )

    members = connected_components(records.drop("numbers"), edges, "entry_id")
    groups = members.groupBy("component").agg(
        F.min("entry_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("library_code").alias("libraries"),
    )
    matched = lookup(
        members, groups.filter(F.col("group_size") > 1), ["component"], "left"
    )
    return matched.fillna(1, ["group_size", "libraries"]).select(
        "entry_id",
        F.coalesce("group_id", "entry_id").alias("group_id"),
        "group_size",
        "libraries",
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of catalog exports into a table of current bibliographic records."""
    store = CatalogStore(spark, new_scratch_path(spark, "current-catalog"))
    feed = read_table(spark, data_dir, "marc_records")
    for batch_id, batch in enumerate(split_into_batches(feed, "entry_id")):
        store.merge(batch, batch_id)
    return store.read()


def catalog_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that describe the same work so they can appear together in search results."""
    return find_match_groups(read_table(spark, data_dir, "marc_records"))
