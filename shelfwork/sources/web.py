"""Fetch web pages over HTTP or from a recorded response log."""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.operators.lookup import salted_join
from shelfwork.scratch import materialize_with_metrics
from shelfwork.sinks.stages import AppendOnlyTable
from shelfwork.sources.http import HttpTransport, Request, RetryPolicy, Transport
from shelfwork.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 6
FETCH_COLUMNS = ("attempts", "status", "content", "error")

# Every pass scans the full URL list, so cap the pass count and use larger passes for huge inputs.
_MAX_PASSES = 100


@dataclass(frozen=True)
class LiveWeb:
    """Transport, retry, concurrency and batching settings for a live crawl."""

    transport: Transport = field(default_factory=HttpTransport)
    retries: RetryPolicy = RetryPolicy(MAX_ATTEMPTS)
    connections_per_host: int = 8
    urls_per_pass: int = 1_000_000


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has no `://`."""
    host = F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
    return F.when(F.contains(url, F.lit("://")), host)


def resolve_url_responses(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one response per logged URL: (url, attempts, status, redirect_to, body, failure).

    Among the first `max_attempts` attempts, use the earliest with an HTTP status. If there is none,
    the status is null and `failure` comes from the last of those attempts. The last three columns
    are optional and are omitted from the result if the log lacks them.
    """
    # Duplicate rows get the same dense rank, which avoids a separate deduplication shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("url").orderBy("requested_at", "request_id")
    )
    has_status = F.col("status").isNotNull()
    attempt_num = F.col("attempts")
    attempts = responses.withColumn("attempts", rank).where(attempt_num <= max_attempts)
    column_conditions = {
        "redirect_to": has_status,
        "body": has_status,
        "failure": ~has_status,
    }
    optional_cols = [
        F.when(condition, F.col(name)).alias(name)
        for name, condition in column_conditions.items()
        if name in responses.columns
    ]
    # Order responses earliest first, followed by failures latest first.
    precedence = F.when(has_status, attempt_num).otherwise(
        2 * max_attempts + 1 - attempt_num
    )
    selected_attempt = F.min_by(
        F.struct("attempts", "status", *optional_cols), precedence
    )
    return (
        attempts.groupBy("url")
        .agg(selected_attempt.alias("answer"))
        .select("url", "answer.*")
    )


def _request_with_retries(settings: LiveWeb, url: str, first_id: int) -> Iterator[dict]:
    """Request a URL, retrying until any HTTP response arrives. Yield one log row per attempt."""
    for attempt in settings.retries:
        row = {
            "request_id": first_id + attempt - 1,
            "url": url,
            "requested_at": datetime.now(UTC),
        }
        start_time = time.monotonic()
        try:
            response = settings.transport(Request(url))
        except OSError as error:
            yield row | {"failure": f"{type(error).__name__}: {error}"}
        else:
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            result = {
                "status": response.status,
                "redirect_to": response.location,
                "body": response.body,
            }
            yield row | result | {"elapsed_ms": elapsed_ms}
            return


def _request_urls(urls: DataFrame, settings: LiveWeb, ids_from: int) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["web_responses"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, first_id in zip(*batch.to_pydict().values(), strict=True):
                yield pa.RecordBatch.from_pylist(
                    list(_request_with_retries(settings, url, first_id)), arrow_schema
                )

    # Each task sends requests sequentially, so the number of salt values caps per-host concurrency.
    salt = F.pmod(F.xxhash64("url"), F.lit(settings.connections_per_host))
    num_partitions = urls.sparkSession.sparkContext.defaultParallelism
    first_id = ids_from + F.monotonically_increasing_id() * settings.retries.attempts
    by_host = urls.repartition(
        num_partitions, url_host("url"), salt
    ).sortWithinPartitions("url")
    return by_host.select("url", first_id.alias("first_id")).mapInArrow(
        fetch_partition, schema
    )


def crawl(urls: DataFrame, settings: LiveWeb, log_folder: str) -> DataFrame:
    """GET each distinct `url` and return all attempts with the `web_responses` schema.

    Attempts are persisted after each pass, and URLs already logged in `log_folder` are skipped.
    Failed requests are recorded as rows and never fail the job.
    """
    response_log = AppendOnlyTable(
        urls.sparkSession, log_folder, SCHEMAS["web_responses"]
    )
    distinct_urls = urls.select("url").dropna().distinct()
    pending = materialize_with_metrics(
        distinct_urls.join(response_log.read(), "url", "left_anti")
    )
    num_passes = min(math.ceil(pending.rows / settings.urls_per_pass), _MAX_PASSES)
    log.info("fetching %d urls in %d passes", pending.rows, num_passes)
    for pass_index in range(num_passes):
        pass_urls = pending.table.where(
            F.pmod(F.hash("url"), F.lit(num_passes)) == pass_index
        )
        last_id = response_log.read().agg(F.max("request_id")).first()[0] or 0
        response_log.append(_request_urls(pass_urls, settings, ids_from=last_id + 1))
    return response_log.read()


def fetch_urls(
    df: DataFrame,
    responses: DataFrame,
    url_col: str = "url",
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Add `attempts`, `status`, `content` and `error` from a recorded log or `crawl` output.

    Only HTTP 200 responses have content. Redirects are not followed, and failed fetches are kept.
    """
    masked_responses = responses.withColumn(
        "body", F.when(F.col("status") == 200, F.col("body"))
    )
    outcomes = resolve_url_responses(
        masked_responses.drop("redirect_to"), max_attempts
    ).select(
        F.col("url").alias(url_col),
        "attempts",
        "status",
        F.col("body").alias("content"),
        F.col("failure").alias("error"),
    )
    fetched = salted_join(df, outcomes, [url_col], "left").fillna({"attempts": 0})
    return fetched.select(*df.columns, *FETCH_COLUMNS)
