"""Harvest OAI-PMH sets from a live provider into a response log.

Pagination within a set is sequential, so the work is parallelized across sets. Each pass fetches
a limited number of pages per set and is persisted before the next one starts. An executor failure
or an interrupted job therefore repeats at most one pass.
"""

import itertools
import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.functions.oai import read_page
from shelfwork.operators.ranking import latest_per_key
from shelfwork.scratch import materialize_with_metrics
from shelfwork.sinks.stages import AppendOnlyTable
from shelfwork.sources.http import (
    TRANSIENT_STATUSES,
    REDIRECT_STATUSES,
    HttpTransport,
    Request,
    RetryPolicy,
    Transport,
)
from shelfwork.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_LOG_SCHEMA = f"{SCHEMAS['oai_responses']}, usable boolean, next_token string"
# response_id = harvest_id * _IDS_PER_HARVEST + the request's sequence number within the harvest.
_IDS_PER_HARVEST = 1 << 32
_MAX_PAUSE_SECONDS = 600
_MAX_REDIRECTS = 10


@dataclass(frozen=True)
class OaiProvider:
    """OAI-PMH endpoint and harvest settings. A None entry in `sets` means the whole repository."""

    endpoint: str
    sets: Sequence[str | None]
    metadata_prefix: str = "oai_dc"
    transport: Transport = field(default_factory=HttpTransport)
    retries: RetryPolicy = RetryPolicy()
    connections: int = 8
    pages_per_pass: int = 500
    verb: str = "ListRecords"

    def set_list(self) -> "OaiProvider":
        """Return a copy of this provider that lists sets instead of records."""
        return replace(self, verb="ListSets", sets=[None])

    def page_url(self, set_id: str | None, token: str | None) -> str:
        """Build the request URL for a set's first page, or for a resumption token."""
        if token is not None:
            params = {"resumptionToken": token}
        elif self.verb == "ListSets":
            params = {}
        elif set_id is not None:
            params = {"metadataPrefix": self.metadata_prefix, "set": set_id}
        else:
            params = {"metadataPrefix": self.metadata_prefix}
        separator = "&" if "?" in self.endpoint else "?"
        return f"{self.endpoint}{separator}{urlencode({'verb': self.verb, **params})}"


def _send_request(provider: OaiProvider, url: str) -> tuple[int | None, str | None]:
    """Return the status and body of one attempt, following redirects and honoring Retry-After."""
    for _ in range(1 + _MAX_REDIRECTS):
        try:
            response = provider.transport(Request(url))
        except OSError:
            return None, None
        time.sleep(min(response.retry_after_seconds, _MAX_PAUSE_SECONDS))
        if response.status not in REDIRECT_STATUSES or response.location is None:
            break
        url = response.location
    return response.status, response.body


def _paginate_harvest(provider: OaiProvider, harvest: dict) -> Iterator[dict]:
    """Fetch the next pages of a harvest, yielding one log row per attempt."""
    token, seen_tokens = harvest["token"], set()
    response_ids = itertools.count(harvest["last_id"] + 1)
    while len(seen_tokens) < provider.pages_per_pass and token not in seen_tokens:
        seen_tokens.add(token)
        page = None
        for _ in provider.retries:
            requested_at = datetime.now(UTC)
            status, body = _send_request(
                provider, provider.page_url(harvest["set_id"], token)
            )
            page = read_page(body, provider.verb) if status == 200 and body else None
            yield {
                "response_id": next(response_ids),
                "harvest_id": harvest["harvest_id"],
                "endpoint": provider.endpoint,
                "set_id": harvest["set_id"],
                "request_token": token,
                "requested_at": requested_at,
                "status": status,
                "body": body,
                "usable": page is not None,
                "next_token": page and page.next_token,
            }
            # A truncated 200 response may succeed on retry; a non-transient error will not.
            if page is not None or status not in (None, 200, *TRANSIENT_STATUSES):
                break
        if page is None or page.next_token is None:
            return
        token = page.next_token


def _request_pages(
    pending_harvests: DataFrame, provider: OaiProvider, num_partitions: int
) -> DataFrame:
    schema = StructType.fromDDL(_LOG_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for harvest in batch.to_pylist():
                for row in _paginate_harvest(provider, harvest):
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return pending_harvests.repartition(num_partitions).mapInArrow(
        fetch_partition, schema
    )


def _get_pending_harvests(
    harvests: DataFrame, responses: DataFrame, retry_failed: bool
) -> DataFrame:
    """Return harvests with pages left to fetch: (harvest_id, set_id, token, last_id)."""
    progress = responses.drop("endpoint", "set_id", "requested_at", "status", "body")
    latest_responses = latest_per_key(progress, ["harvest_id"], ["response_id"])
    is_pending = F.when(F.col("usable"), F.col("next_token").isNotNull()).otherwise(
        retry_failed
    )
    fetched_tokens = progress.where("usable").select(
        F.col("harvest_id").alias("answered_id"),
        F.col("request_token").alias("answered_token"),
    )
    already_fetched = (F.col("harvest_id") == F.col("answered_id")) & (
        F.col("token") == F.col("answered_token")
    )
    return (
        harvests.join(latest_responses, "harvest_id", "left")
        .where(is_pending)
        .select(
            "harvest_id",
            "set_id",
            F.coalesce("next_token", "request_token").alias("token"),
            F.coalesce("response_id", F.col("harvest_id") * _IDS_PER_HARVEST).alias(
                "last_id"
            ),
        )
        .join(fetched_tokens, already_fetched, "left_anti")
    )


def harvest_oai(
    spark: SparkSession, provider: OaiProvider, log_folder: str
) -> DataFrame:
    """Harvest the provider's sets and return all responses with the `oai_responses` schema.

    Harvest ids are assigned in set order, starting at 1. If a page fails on every attempt, its set
    is left incomplete and the other sets continue. Rerunning with the same sets and `log_folder`
    resumes from the log and skips pages that were already fetched.
    """
    set_ids = pa.array(list(dict.fromkeys(provider.sets)), pa.string())
    harvests = spark.createDataFrame(
        pa.table(
            {
                "harvest_id": pa.array(range(1, len(set_ids) + 1), pa.int64()),
                "set_id": set_ids,
            }
        )
    )
    response_log = AppendOnlyTable(spark, log_folder, _LOG_SCHEMA)
    logged = response_log.read().select("harvest_id", "set_id", "endpoint")
    if not logged.subtract(
        harvests.withColumn("endpoint", F.lit(provider.endpoint))
    ).isEmpty():
        raise ValueError(
            f"{log_folder} holds a harvest of another endpoint or other sets"
        )

    retry_failed = True
    while (
        pending := materialize_with_metrics(
            _get_pending_harvests(harvests, response_log.read(), retry_failed)
        )
    ).rows:
        log.info("requesting pages of %d sets from %s", pending.rows, provider.endpoint)
        num_partitions = min(pending.rows, provider.connections)
        response_log.append(_request_pages(pending.table, provider, num_partitions))
        retry_failed = False
    return response_log.read().drop("usable", "next_token")
