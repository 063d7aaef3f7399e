"""Split harvest envelopes into records, sets and errors, and report on each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import parse_record
from shelfwork.operators.rows import repartition_if_small
from shelfwork.scratch import new_scratch_path
from shelfwork.sinks.stages import (
    QUARANTINE,
    build_quarantine_column,
    write_and_read_stage,
)
from shelfwork.sources.tables import read_table


def _unpack_envelopes(envelopes: DataFrame, payload_col: str) -> DataFrame:
    with_payload = envelopes.filter(F.col(payload_col).isNotNull())
    return with_payload.select("envelope_id", "harvested_at", f"{payload_col}.*")


def extract_oai_records(envelopes: DataFrame) -> DataFrame:
    """Return record envelopes as (envelope_id, harvested_at, id, set_id, document)."""
    return _unpack_envelopes(envelopes, "oai_record")


def extract_oai_sets(envelopes: DataFrame) -> DataFrame:
    """Return set envelopes as (envelope_id, harvested_at, id, name)."""
    return _unpack_envelopes(envelopes, "oai_set")


def extract_oai_errors(envelopes: DataFrame) -> DataFrame:
    """Return error envelopes as (envelope_id, harvested_at, set_id, code, message)."""
    return _unpack_envelopes(envelopes, "oai_error")


def deduplicate_envelopes(df: DataFrame) -> DataFrame:
    """Deduplicate on `envelope_id`; rows that share an id are identical redeliveries."""
    return df.dropDuplicates(["envelope_id"])


def extract_dc(records: DataFrame) -> DataFrame:
    """Replace `document` with its parsed `state`, `datestamp`, `deleted` flag and `elements`.

    `state` is `ok`, `no_metadata`, `deleted`, `malformed` or `missing`. The last two are flagged
    for quarantine with their raw text, so an invalid document never affects other rows.
    """
    record = F.col("_record")
    reject_reason = F.when(F.col("document").isNull(), "missing").when(
        record.isNull(), "malformed"
    )
    state = (
        reject_reason.when(record["deleted"], "deleted")
        .when(F.size(record["elements"]) == 0, "no_metadata")
        .otherwise("ok")
    )
    return (
        repartition_if_small(records)
        .withColumn("_record", parse_record("document"))
        .select(
            "*",
            state.alias("state"),
            "_record.datestamp",
            "_record.deleted",
            "_record.elements",
            build_quarantine_column(reject_reason, "document"),
        )
        .drop("document", "_record")
    )


def validate_records(envelopes: DataFrame, path: str) -> DataFrame:
    """Write the state of each deduplicated record to `path`, quarantining invalid records."""
    records = extract_dc(extract_oai_records(envelopes))
    states = records.select(
        "envelope_id", "id", "set_id", "state", "datestamp", QUARANTINE
    )
    return write_and_read_stage(deduplicate_envelopes(states), path)


def build_set_directory(envelopes: DataFrame) -> DataFrame:
    """Return every set that is listed or has harvested records, with its latest name and counts."""
    name_order = F.when(
        F.col("name").isNotNull(), F.struct("harvested_at", "envelope_id")
    )
    listed_sets = (
        deduplicate_envelopes(extract_oai_sets(envelopes).dropna(subset=["id"]))
        .groupBy(F.col("id").alias("set_id"))
        .agg(F.max_by("name", name_order).alias("name"), F.count("*").alias("listings"))
    )
    delivery_stats = (
        extract_oai_records(envelopes)
        .drop("document")
        .dropna(subset=["set_id"])
        .distinct()
        .groupBy("set_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("id").alias("records"),
            F.max("harvested_at").alias("last_delivery_at"),
        )
    )
    return listed_sets.join(delivery_stats, "set_id", "full").fillna(
        0, ["listings", "deliveries", "records"]
    )


def build_error_report(envelopes: DataFrame) -> DataFrame:
    """Aggregate errors by set and code; `recovered` means the set delivered a record afterwards."""
    errors = (
        deduplicate_envelopes(extract_oai_errors(envelopes))
        .groupBy("set_id", "code")
        .agg(
            F.count("*").alias("errors"),
            F.min("harvested_at").alias("first_at"),
            F.max("harvested_at").alias("last_at"),
            F.max_by("message", F.struct("harvested_at", "envelope_id")).alias(
                "last_message"
            ),
        )
    )
    latest_deliveries = (
        extract_oai_records(envelopes)
        .groupBy("set_id")
        .agg(F.max("harvested_at").alias("latest"))
    )
    has_recovered = F.coalesce(F.col("latest") > F.col("last_at"), F.lit(False))
    joined = errors.join(latest_deliveries, "set_id", "left")
    return joined.withColumn("recovered", has_recovered).drop("latest")


def oai_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify harvested records as valid, deleted or invalid."""
    envelopes = read_table(spark, data_dir, "oai_envelopes")
    return validate_records(envelopes, new_scratch_path(spark, "record-states"))


def oai_set_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers' sets with harvest statistics for each."""
    return build_set_directory(read_table(spark, data_dir, "oai_envelopes"))


def oai_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize harvest errors by set and error code."""
    return build_error_report(read_table(spark, data_dir, "oai_envelopes"))
