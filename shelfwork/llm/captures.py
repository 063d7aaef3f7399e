"""Assemble web archive (WARC) records into captures.

A crawler stores one fetch as several records linked by `WARC-Concurrent-To`. The direction of
these references varies by crawler, and the records may be in different files, so they are
matched by joining on record IDs rather than by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.warc import read_records, write_archives
from shelfwork.operators.lookup import lookup
from shelfwork.operators.rows import repartition_if_small
from shelfwork.scratch import new_scratch_path, stored
from shelfwork.sources.tables import read_table

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_COMPANION_RECORD_TYPES = {"requests": "request", "metadata": "metadata"}
_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "start_line",
    "fields",
)
_PAYLOAD_COLUMNS = ("refers_to", "payload_bytes", "payload_digest", "payload")


def _resolve_capture_ids(records_df: DataFrame) -> DataFrame:
    """Map each `record_id` within two hops of a response to the nearest one, as `capture_id`."""
    references_df = records_df.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges_df = references_df.union(references_df.select("other", "record_id"))
    responses_df = records_df.filter(F.col("record_type").isin(*_RESPONSE_RECORD_TYPES))
    one_hop_df = (
        edges_df.join(
            responses_df.select(F.col("record_id").alias("other")), "other", "left_semi"
        )
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    two_hop_df = edges_df.join(
        one_hop_df.withColumnRenamed("record_id", "other"), "other"
    ).drop("other")
    return (
        one_hop_df.withColumn("steps", F.lit(1))
        .unionByName(two_hop_df.withColumn("steps", F.lit(2)))
        .groupBy("record_id")
        .agg(F.min(F.struct("steps", "capture_id"))["capture_id"].alias("capture_id"))
    )


def assemble_captures(
    records_df: DataFrame, companions_per_row: int = 10_000
) -> DataFrame:
    """Group `read_records` output into one nested row per capture, materializing the input once.

    The columns are `capture_id`, the `response` struct (which may be a revisit or a resource), and
    the `requests` and `metadata` arrays, sorted by record ID and without payloads. A request or
    metadata record is assigned to the response it references or is referenced by, directly or
    through one other record. The nearest response is chosen, with ties broken by lowest ID. An
    unmatched record becomes its own capture with a null response.

    Records are deduplicated by ID. Corrupt records, records without an ID and other record types,
    such as `warcinfo`, are excluded. To bound row size, a capture with more than
    `companions_per_row` request and metadata records overflows into extra rows with no response.
    The `part` column numbers the overflow rows and is 0 otherwise. Extra input columns are
    ignored, and an empty input produces an empty result.
    """
    record_id = F.col("record_id")
    record_type = F.col("record_type")
    valid_df = records_df.filter(record_id.isNotNull()).select(
        *_HEADER_COLUMNS, *_PAYLOAD_COLUMNS, "concurrent_to"
    )
    valid_df = stored(valid_df)
    capture_ids_df = stored(_resolve_capture_ids(valid_df))
    num_parts = F.ceil(F.count("*") / companions_per_row).alias("parts")
    oversized_df = (
        capture_ids_df.groupBy("capture_id").agg(num_parts).filter(F.col("parts") > 1)
    )
    part = F.coalesce(F.pmod(F.xxhash64(record_id), "parts"), F.lit(0))

    def collect_headers(type_name: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(record_type == type_name, F.struct(*_HEADER_COLUMNS)))
        )

    companions_df = (
        valid_df.filter(record_type.isin(*_COMPANION_RECORD_TYPES.values()))
        .join(
            lookup(capture_ids_df, oversized_df, ["capture_id"], "left"),
            "record_id",
            "left",
        )
        .groupBy(
            F.coalesce("capture_id", record_id).alias("capture_id"), part.alias("part")
        )
        .agg(
            *(
                collect_headers(type_name).alias(name)
                for name, type_name in _COMPANION_RECORD_TYPES.items()
            )
        )
    )
    responses_df = (
        valid_df.filter(record_type.isin(*_RESPONSE_RECORD_TYPES))
        .groupBy(record_id.alias("capture_id"))
        .agg(F.min(F.struct(*_HEADER_COLUMNS, *_PAYLOAD_COLUMNS)).alias("response"))
        .withColumn("part", F.lit(0).cast("bigint"))
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in _COMPANION_RECORD_TYPES
    }
    return responses_df.join(companions_df, ["capture_id", "part"], "full").withColumns(
        non_null_arrays
    )


def metadata_field(name: str) -> Column:
    """Return a capture's first metadata value for the lowercase field `name`, or null."""
    matches = F.filter(
        F.flatten("metadata.fields"), lambda field: field["name"] == name
    )
    return F.get(matches, 0)["value"]


def flatten_captures(captures_df: DataFrame) -> DataFrame:
    """Return one flat row per capture written by `write_archives`, with revisits resolved.

    A revisit takes its payload size and digest from the original capture, whose page ID becomes
    `refers_to`. These columns are null if the original is not in `captures_df`.
    """
    pages_df = stored(
        captures_df.select(
            "capture_id",
            metadata_field("page-id").try_cast("bigint").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            F.col("response.refers_to").alias("original_id"),
            "response.target_uri",
            F.substring_index(F.get("requests.start_line", 0), " ", 1).alias(
                "request_method"
            ),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = pages_df.filter(is_revisit).drop("payload_bytes", "payload_digest")
    originals_df = pages_df.select(
        F.col("capture_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).join(revisits_df.select("original_id").distinct(), "original_id", "left_semi")
    resolved_df = lookup(revisits_df, originals_df, ["original_id"], "left")
    return resolved_df.unionByName(
        pages_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "request_method",
        "target_uri",
    )


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives, read them back and summarize each page's capture."""
    pages_df = repartition_if_small(read_table(spark, data_dir, "pages"))
    archives_df = write_archives(pages_df, new_scratch_path(spark, "archives"))
    captures_df = assemble_captures(read_records(archives_df, with_payload=False))
    return flatten_captures(captures_df).drop("target_uri")
