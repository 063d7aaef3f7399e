"""Index stored records by id and deliver bulk files to a search cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.marc_json import parse_field_entries, parse_record_outline
from shelfwork.functions.text import is_non_empty
from shelfwork.operators.ranking import latest_per_key
from shelfwork.operators.rows import cached, repartition_if_small
from shelfwork.plans.catalog.fields import parse_stored_json
from shelfwork.plans.catalog.topics import CATALOG_TARGET
from shelfwork.scratch import new_scratch_path
from shelfwork.sinks.bulk import (
    BulkFolder,
    build_bulk_entries,
    json_to_actions,
    pack_payloads,
    parse_entries,
    rows_to_actions,
    unpack_payloads,
)
from shelfwork.sinks.delivery import Delivery
from shelfwork.sinks.stages import (
    filter_accepted,
    build_quarantine_column,
    filter_quarantined,
    stage,
)
from shelfwork.sources.tables import read_table

BIB_DOCUMENT_COLUMNS = ("bib_id", "id", "titles", "subjects", "notes")


def index_bibs(bibs: DataFrame, bulk: BulkFolder) -> int:
    """Upsert the latest load of each record by id, so reruns do not create duplicates.

    Rows without an id go to the batch's quarantine. Returns the batch number.
    """
    reject_reason = F.when(~is_non_empty("id"), "no_id")
    validated = bibs.select(
        "bib_id",
        build_quarantine_column(
            reject_reason, F.to_json(F.struct(*BIB_DOCUMENT_COLUMNS))
        ),
    )
    valid_bibs = bibs.filter(is_non_empty("id")).select(
        *BIB_DOCUMENT_COLUMNS, "loaded_at"
    )
    latest = latest_per_key(valid_bibs, ["id"], ["loaded_at", "bib_id"]).drop(
        "loaded_at"
    )
    return bulk.send(
        rows_to_actions(latest, "id"), rejects=filter_quarantined(validated)
    )


def index_stored_json(stored: DataFrame, bulk: BulkFolder) -> int:
    """Upsert the latest parseable MARC-in-JSON document for each id, leaving its body unchanged.

    Rows with a missing id or unparseable JSON go to the batch's quarantine.
    """
    reject_reason = F.when(~F.col("readable"), "unreadable").when(
        ~is_non_empty("id"), "no_id"
    )
    validated = parse_stored_json(repartition_if_small(stored)).select(
        "json_id",
        "id",
        "loaded_at",
        "record_json",
        build_quarantine_column(reject_reason, "marc"),
    )
    with cached(validated):
        latest = latest_per_key(
            filter_accepted(validated), ["id"], ["loaded_at", "json_id"]
        )
        rejects = filter_quarantined(validated).drop("record_json")
        return bulk.send(json_to_actions(latest, "record_json", "id"), rejects=rejects)


def index_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored catalog by record id twice and return the resulting index."""
    bibs = read_table(spark, data_dir, "stored_bibs")
    bulk = BulkFolder(spark, new_scratch_path(spark, "catalog-index"), CATALOG_TARGET)
    index_bibs(bibs, bulk)
    index_bibs(bibs, bulk)
    schema = bibs.select(*BIB_DOCUMENT_COLUMNS).drop("id").schema
    documents = bulk.last_actions().select(
        "doc_id", F.from_json("body", schema).alias("document")
    )
    return documents.select("doc_id", "document.*")


def index_ready_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pre-serialized JSON records by id, passing each body through unchanged."""
    bulk = BulkFolder(spark, new_scratch_path(spark, "json-index"), CATALOG_TARGET)
    index_stored_json(read_table(spark, data_dir, "marc_json"), bulk)
    outline = F.col("outline")
    documents = bulk.actions().withColumn("outline", parse_record_outline("body"))
    return documents.select(
        "doc_id",
        "body",
        "outline.leader",
        parse_field_entries(outline)["key"].alias("tags"),
    )


def index_bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog as size-limited bulk requests and report which one holds each record."""
    bibs = read_table(spark, data_dir, "stored_bibs").select(*BIB_DOCUMENT_COLUMNS)
    payloads = pack_payloads(build_bulk_entries(rows_to_actions(bibs), CATALOG_TARGET))
    entries = unpack_payloads(stage(payloads, new_scratch_path(spark, "payloads")))
    sized_entries = entries.withColumn(
        "bytes", (F.octet_length("entry") + 1).cast("bigint")
    )
    ids = F.from_json("body", "bib_id bigint, id string")
    return (
        parse_entries(sized_entries)
        .withColumn("names", ids)
        .select("names.*", "batch", "bytes")
    )


def index_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each stored record by row id and report its delivery status from recorded responses."""
    scratch_dir = new_scratch_path(spark, "delivery")
    bulk = BulkFolder(spark, f"{scratch_dir}/bulk", CATALOG_TARGET)
    bibs = read_table(spark, data_dir, "stored_bibs").select(*BIB_DOCUMENT_COLUMNS)
    responses = read_table(spark, data_dir, "index_replies")
    delivery = Delivery(bulk, scratch_dir)
    batch_id = bulk.send(rows_to_actions(bibs, "bib_id"))
    delivery.record(
        batch_id, responses.withColumn("doc_id", F.col("bib_id").cast("string"))
    )
    return delivery.receipts().drop("action", "sending")
