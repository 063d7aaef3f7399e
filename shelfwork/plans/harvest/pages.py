"""Reconstruct each harvest's page chain from a log of OAI-PMH responses.

The log contains every attempt, including failures, duplicate fetches and orphaned pages. A
harvest's chain consists of the pages reachable from its first page via resumption tokens.

Each body is parsed once, on read. The chain is then computed from a narrow projection.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import (
    NO_CONTENTS,
    RECORD_DOCUMENTS,
    SET_ENTRIES,
    ContentExtractor,
    parse_page,
)
from shelfwork.operators.chains import LINKS_PER_TASK, compute_chain_positions
from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import latest_per_key
from shelfwork.operators.rows import repartition_if_small
from shelfwork.operators.sequences import build_sequences
from shelfwork.scratch import checkpoint, stored
from shelfwork.sources.tables import read_table

UNFINISHED_STATES = ("stopped", "error", "loop")


def parse_pages(
    responses: DataFrame, extractor: ContentExtractor = NO_CONTENTS
) -> DataFrame:
    """Materialize the valid responses, replacing `body` with its parsed `page` and `contents`."""
    parsed = repartition_if_small(responses.filter(F.col("status") == 200)).select(
        *responses.drop("status", "body").columns,
        parse_page("body", extractor).alias("parsed")
    )
    return stored(
        parsed.filter(F.col("parsed").isNotNull())
        .select("*", "parsed.*")
        .drop("parsed")
    )


def build_page_chain(
    parsed: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one row per reachable page from `parse_pages`, with a 1-based `page_no` per harvest.

    The earliest well-formed response to each token is used. A chain ends at a page without a
    token, at a token without a valid response, or before it would request a token again. The
    columns are `harvest_id`, `page_no`, `response_id` and the fields of `functions.oai.Page`.
    """
    earliest = F.min_by(
        F.struct("response_id", "page"), F.struct("requested_at", "response_id")
    )
    pages = checkpoint(
        parsed.groupBy("harvest_id", "request_token")
        .agg(earliest.alias("answer"))
        .select("harvest_id", "request_token", "answer.response_id", "answer.page.*")
    )
    links = pages.select("response_id", "harvest_id", "request_token", "next_token")
    positions = compute_chain_positions(
        links.toDF("id", "chain", "node", "next"), links_per_task
    )
    return pages.join(positions.toDF("response_id", "page_no"), "response_id").select(
        "harvest_id",
        "page_no",
        "response_id",
        "records",
        "next_token",
        "list_size",
        "error_code",
    )


def build_harvest_report(responses: DataFrame, chain: DataFrame) -> DataFrame:
    """Report each harvest's progress, including the resumption token for stopped harvests.

    `state` is `complete`, `empty`, `error`, `loop` or `stopped`, and `error_code` is the protocol
    error that ended the harvest. `announced` is the expected record count from the first page,
    for comparison with the number of `records` received.
    """
    # A chain requests the next token of every page except the last, so it ends in a cycle if and
    # only if it contains a duplicate token.
    totals = chain.groupBy("harvest_id").agg(
        F.count("*").alias("pages"),
        F.sum("records").alias("records"),
        F.max(F.when(F.col("page_no") == 1, F.col("list_size"))).alias("list_size"),
        (F.count_distinct("next_token") < F.count("next_token")).alias("loops"),
        F.max_by(F.struct("next_token", "error_code"), "page_no").alias("last"),
    )
    error_code = F.col("last.error_code")
    next_token = F.col("last.next_token")
    state = (
        F.when(F.col("last").isNull(), "stopped")
        .when(error_code == "noRecordsMatch", "empty")
        .when(error_code.isNotNull(), "error")
        .when(next_token.isNull(), "complete")
        .when(F.col("loops"), "loop")
        .otherwise("stopped")
    )
    requests = responses.select("harvest_id", "endpoint", "set_id", "response_id")
    harvests = latest_per_key(requests, ["harvest_id"], ["response_id"])
    return harvests.join(totals, "harvest_id", "left").select(
        "harvest_id",
        "endpoint",
        "set_id",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.col("list_size").try_cast("bigint").alias("announced"),
        state.alias("state"),
        F.when(state == "stopped", next_token).alias("resume_token"),
        error_code.alias("error_code"),
    )


def _join_page_chain(parsed: DataFrame, chain: DataFrame) -> DataFrame:
    return lookup(parsed, chain.select("response_id", "page_no"), ["response_id"])


def extract_listed_sets(responses: DataFrame) -> DataFrame:
    """Return (endpoint, set_id, name, listings) for each set on the reachable ListSets pages.

    `listings` counts a set's entries, and `name` is the last non-null name among them.
    """
    parsed = parse_pages(responses, SET_ENTRIES)
    name_order = F.when(
        F.col("col.name").isNotNull(), F.struct("harvest_id", "page_no", "pos")
    )
    return (
        _join_page_chain(parsed, build_page_chain(parsed))
        .select("endpoint", "harvest_id", "page_no", F.posexplode("contents"))
        .filter(F.col("col.id").isNotNull())
        .groupBy("endpoint", F.col("col.id").alias("set_id"))
        .agg(
            F.max_by("col.name", name_order).alias("name"),
            F.count("*").alias("listings"),
        )
    )


def count_records_per_set(responses: DataFrame, sets: DataFrame) -> DataFrame:
    """Count records per set on reachable ListRecords pages, joined to `extract_listed_sets`."""
    chain = build_page_chain(parse_pages(responses)).select("response_id", "records")
    return (
        responses.join(chain, "response_id", "left")
        .groupBy("endpoint", "set_id")
        .agg(F.sum("records").alias("records"))
        .join(sets, ["endpoint", "set_id"], "left")
        .select("endpoint", "set_id", "name", "listings", "records")
        .fillna(0)
    )


def extract_chain_records(parsed: DataFrame, chain: DataFrame) -> DataFrame:
    """Return all `PARSED_RECORDS` on reachable pages with their positions, keeping duplicates."""
    exploded = F.posexplode("contents").alias("place", "record")
    records = _join_page_chain(parsed, chain).select(
        "harvest_id", "page_no", "set_id", exploded
    )
    return records.select(
        "harvest_id",
        "page_no",
        (F.col("place") + 1).alias("record_no"),
        "set_id",
        "record.*",
    )


def _build_envelope(payload_col: str, **fields: Column) -> Column:
    """Build an envelope struct with `payload_col` populated and the other two payloads null."""
    payload = F.struct(*(value.alias(name) for name, value in fields.items()))
    payload_cols = ("oai_record", "oai_set", "oai_error")
    return F.struct(
        *(
            (payload if name == payload_col else F.lit(None)).alias(name)
            for name in payload_cols
        )
    )


def _build_page_envelopes(
    contents: Column, set_id: Column, set_name: Column, is_first_page: Column
) -> Column:
    def wrap_record(record: Column) -> Column:
        return _build_envelope(
            "oai_record", id=record["id"], set_id=set_id, document=record["document"]
        )

    def wrap_error(error: Column) -> Column:
        return _build_envelope(
            "oai_error", set_id=set_id, code=error["code"], message=error["message"]
        )

    set_envelope = _build_envelope("oai_set", id=set_id, name=set_name)
    return F.concat(
        F.array_repeat(set_envelope, is_first_page.cast("int")),
        F.transform(contents["records"], wrap_record),
        F.transform(contents["errors"], wrap_error),
    )


def build_chain_envelopes(
    parsed: DataFrame,
    chain: DataFrame,
    first_id: int = 1,
    sets: DataFrame | None = None,
) -> DataFrame:
    """Convert `RECORD_DOCUMENTS` on reachable pages to `oai_envelopes` for merges and reports.

    Emits one set envelope per harvest and one envelope per record and per error. Set names come
    from `sets` (see `extract_listed_sets`), if provided. Ids are assigned sequentially from
    `first_id` in arrival order.
    """
    is_first_page = F.col("page_no") == 1
    envelope_count = (
        F.col("page.records")
        + F.array_size("contents.errors")
        + is_first_page.cast("int")
    )
    page_sizes = parsed.join(
        chain.select("response_id", "page_no"), "response_id"
    ).select(
        "response_id",
        "requested_at",
        "page_no",
        "endpoint",
        "set_id",
        envelope_count.alias("count"),
    )
    if sets is None:
        page_sizes = page_sizes.withColumn("name", F.lit(None).cast("string"))
    else:
        page_sizes = lookup(page_sizes, sets, ["endpoint", "set_id"], "left")
    page_offsets = (
        build_sequences(stored(page_sizes), [], ["requested_at", "response_id"])
        .with_running_total("so_far", F.col("count"))
        .rows()
        .withColumn("first_on_page", first_id + F.col("so_far") - F.col("count"))
        .select("response_id", "page_no", "name", "first_on_page")
    )
    envelopes = _build_page_envelopes(
        F.col("contents"), F.col("set_id"), F.col("name"), is_first_page
    )
    return (
        lookup(parsed, page_offsets, ["response_id"])
        .select(
            "first_on_page",
            "requested_at",
            F.posexplode(envelopes).alias("place", "envelope"),
        )
        .select(
            (F.col("first_on_page") + F.col("place")).alias("envelope_id"),
            F.col("requested_at").alias("harvested_at"),
            "envelope.*",
        )
    )


def harvest_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each harvest's resumption tokens through the saved responses."""
    return build_page_chain(
        parse_pages(read_table(spark, data_dir, "oai_responses"))
    ).drop("list_size")


def harvest_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each harvest's completion state, record count and resume point."""
    responses = read_table(spark, data_dir, "oai_responses")
    report = build_harvest_report(responses, build_page_chain(parse_pages(responses)))
    return report.drop("endpoint", "set_id", "error_code")


def harvest_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the saved responses into one envelope per record, set and protocol error."""
    parsed = parse_pages(read_table(spark, data_dir, "oai_responses"), RECORD_DOCUMENTS)
    return build_chain_envelopes(parsed, build_page_chain(parsed))
