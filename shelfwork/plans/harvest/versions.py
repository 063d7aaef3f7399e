"""Resolve the current version of re-harvested records and detect changes between versions.

Versions are ordered by the provider's datestamp, compared as a string, and then by arrival. A
late-arriving stale version therefore never overwrites a newer one or restores a deleted record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import DC_ELEMENTS, dc_columns, dc_map
from shelfwork.operators.ranking import latest_per_key
from shelfwork.operators.rows import split_into_batches
from shelfwork.operators.sequences import build_sequences
from shelfwork.plans.harvest.envelopes import (
    deduplicate_envelopes,
    extract_dc,
    extract_oai_records,
)
from shelfwork.scratch import checkpoint, new_scratch_path
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.sinks.stages import QUARANTINE, filter_accepted, build_quarantine_column
from shelfwork.sources.tables import read_table

VERSION_ORDER = ("datestamp", "envelope_id")


def extract_record_versions(records: DataFrame) -> DataFrame:
    """Apply `extract_dc` and also flag records without an id for quarantine."""
    id_quarantine = build_quarantine_column(
        F.when(F.col("id").isNull(), "no_id"), "document"
    )
    parsed = extract_dc(records.withColumn("_no_id", id_quarantine))
    return parsed.withColumn(QUARANTINE, F.coalesce(QUARANTINE, "_no_id")).drop(
        "_no_id"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per id, keeping tombstones to supersede late-arriving versions."""
    return latest_per_key(versions, ["id"], VERSION_ORDER)


def current_records(envelopes: DataFrame, **fields: Column) -> DataFrame:
    """Return `id`, `envelope_id`, `set_id` and `fields` for each current, non-deleted record.

    `fields` are derived before the shuffle to avoid shuffling the full `elements` map.
    """
    versions = filter_accepted(
        extract_record_versions(extract_oai_records(envelopes))
    ).withColumns(fields)
    latest = latest_versions(
        versions.select("id", *VERSION_ORDER, "set_id", "deleted", *fields)
    )
    return latest.filter(~F.col("deleted")).drop("datestamp", "deleted")


class RecordStore:
    """A merge-on-read table of current records with all fifteen Dublin Core columns."""

    _SCHEMA = "id string, envelope_id bigint, set_id string, datestamp string, deleted boolean"

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join([self._SCHEMA, *(f"{name} string" for name in DC_ELEMENTS)])
        self.table = MergeOnReadTable(spark, path, schema, latest_versions)

    def merge(self, envelopes: DataFrame, batch_id: int | str) -> bool:
        """Upsert and delete by record id. Merges are idempotent and independent of batch order."""
        header_cols = ("id", "envelope_id", "set_id", "datestamp", "deleted")
        versions = extract_record_versions(extract_oai_records(envelopes))
        updates = versions.select(*header_cols, *dc_columns("elements"), QUARANTINE)
        return self.table.fold_and_merge(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the current records, excluding deleted ones."""
        return self.table.read().filter(~F.col("deleted")).drop("deleted")


def detect_field_changes(envelopes: DataFrame) -> DataFrame:
    """Return one row per version and element whose value differs from the previous version."""
    versions = filter_accepted(extract_record_versions(extract_oai_records(envelopes)))
    dc_maps = versions.select("id", *VERSION_ORDER, dc_map("elements").alias("dc"))
    version_pairs = (
        build_sequences(
            checkpoint(deduplicate_envelopes(dc_maps)), ["id"], VERSION_ORDER
        )
        .with_previous("previous", F.struct("envelope_id", "dc"))
        .rows()
    )
    elements = F.array_union(F.map_keys("dc"), F.map_keys("previous.dc"))
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        version_pairs.withColumn("element", F.explode(elements))
        .select(
            "envelope_id",
            "element",
            "id",
            F.col("previous.envelope_id").alias("previous_envelope_id"),
            F.try_element_at("previous.dc", "element").alias("old_value"),
            F.try_element_at("dc", "element").alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
    )


def dc_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge harvest batches into one table of current records."""
    store = RecordStore(spark, new_scratch_path(spark, "current-records"))
    envelopes = read_table(spark, data_dir, "oai_envelopes")
    for batch_id, batch in enumerate(split_into_batches(envelopes, "envelope_id")):
        store.merge(batch, batch_id)
    return store.read().select(
        "id",
        "envelope_id",
        "set_id",
        "datestamp",
        "title",
        "creator",
        "subject",
        "date",
    )


def dc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level changes between consecutive versions of each harvested record."""
    return detect_field_changes(read_table(spark, data_dir, "oai_envelopes"))
