"""Deliver bulk files to a search cluster and store a receipt for every action.

A bulk request can succeed while individual items fail, so every item response is checked. A
receipt's `outcome` is `delivered`, `rejected` (permanent error), or `failed` (transient error on
the last attempt). Rejected and failed entries are quarantined so they can be fixed and resent.
If the cluster is unreachable, denies access or rejects every request, the job fails instead.

Tasks may be retried, so only documents with ids are guaranteed to be indexed exactly once.
"""

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork import files
from shelfwork.operators.rows import flat_map
from shelfwork.sinks.bulk import ENTRY_PATTERN, BulkFolder, pack_payloads, parse_entries
from shelfwork.sinks.stages import (
    is_committed,
    build_quarantine_column,
    write_once,
    write_stage,
)
from shelfwork.sources.http import (
    TRANSIENT_STATUSES,
    HttpTransport,
    Request,
    RetryPolicy,
    Transport,
)

MAX_ATTEMPTS = 6
RECEIPT_SCHEMA = "doc_id string, action string, outcome string, status int, attempts int, error string"

_MALFORMED, _TOO_LARGE = 400, 413
# If this many evenly spaced entries are each rejected, assume the entries are not the cause.
_NUM_PROBES = 8
# Matches an action line through its `_type` field, capturing the prefix that holds `_index`.
_TYPE_PATTERN = r'\A(\{"\w+":\{"_index":"(?:[^"\\]|\\.)*+"),"_type":"(?:[^"\\]|\\.)*+"'


@dataclass(frozen=True)
class SearchCluster:
    """Search cluster settings. Tasks rotate through `nodes` and never contact any other address.

    Receipts are written after each connection has posted up to `payloads_per_receipt` payloads.
    If `mapping_types` is false, `_type` is stripped from action lines, as newer servers require.
    """

    nodes: tuple[str, ...]
    transport: Transport = field(
        default_factory=lambda: HttpTransport(timeout_seconds=120)
    )
    retries: RetryPolicy = RetryPolicy(MAX_ATTEMPTS, wait_seconds=1.0, backoff=2.0)
    connections: int = 32
    payloads_per_receipt: int = 64
    mapping_types: bool = True

    def has_index(self, index: str) -> bool:
        """Return whether an index exists. The cluster auto-creates a missing one on first write."""
        response = self.transport(
            Request(f"{self.nodes[0].rstrip('/')}/{index}/_settings")
        )
        if response.status not in (200, 404):
            raise ConnectionError(f"the cluster answered with status {response.status}")
        return response.status == 200


class _ItemResponse(NamedTuple):
    outcome: str
    status: int | None
    error: str | None
    given_id: str | None = None


class _RequestRejectedError(Exception):
    """The whole request was rejected as malformed or too large. `args` is (status, message)."""


def _parse_item_response(item: dict) -> _ItemResponse:
    ((action, result),) = item.items()
    status = result["status"]
    already_deleted = action == "delete" and status == 404
    if 200 <= status < 300 or already_deleted:
        return _ItemResponse("delivered", status, None, result.get("_id"))
    outcome = "failed" if status in TRANSIENT_STATUSES else "rejected"
    return _ItemResponse(outcome, status, json.dumps(result.get("error")))


def _send_bulk_request(
    cluster: SearchCluster, node: str, entries: list[str]
) -> list[_ItemResponse | None]:
    """Send one bulk request and return each entry's response, or None if it has no usable one."""
    payload = "".join(f"{entry}\n" for entry in entries)
    request = Request(f"{node.rstrip('/')}/_bulk", payload, "application/x-ndjson")
    try:
        response = cluster.transport(request)
    except OSError:
        return [None] * len(entries)
    if response.status in (_MALFORMED, _TOO_LARGE):
        raise _RequestRejectedError(response.status, response.body)
    if response.status != 200 and response.status not in TRANSIENT_STATUSES:
        raise ConnectionError(
            f"{node} answers bulk requests with status {response.status}"
        )
    try:
        results = [
            _parse_item_response(item) for item in json.loads(response.body)["items"]
        ]
    except (AttributeError, KeyError, TypeError, ValueError):
        results = []
    return results if len(results) == len(entries) else [None] * len(entries)


def _send_with_bisection(
    cluster: SearchCluster, node: str, entries: list[str]
) -> list[_ItemResponse | None]:
    """Send entries, recursively bisecting rejected requests to isolate the bad entries."""
    try:
        return _send_bulk_request(cluster, node, entries) if entries else []
    except _RequestRejectedError as error:
        if len(entries) == 1:
            return [_ItemResponse("rejected", *error.args)]
    return _split_and_send(cluster, node, entries)


def _split_and_send(
    cluster: SearchCluster, node: str, entries: list[str]
) -> list[_ItemResponse | None]:
    mid = len(entries) // 2
    return _send_with_bisection(cluster, node, entries[:mid]) + _send_with_bisection(
        cluster, node, entries[mid:]
    )


def _post_entries(
    cluster: SearchCluster, node: str, entries: list[str]
) -> list[_ItemResponse | None]:
    """Send entries with bisection, failing fast if probes show that every request is rejected."""
    if len(entries) < _NUM_PROBES:
        return _send_with_bisection(cluster, node, entries)
    try:
        return _send_bulk_request(cluster, node, entries)
    except _RequestRejectedError as error:
        status, message = error.args

    probed: dict[int, _ItemResponse | None] = {}
    for index in (len(entries) * i // _NUM_PROBES for i in range(_NUM_PROBES)):
        try:
            (probed[index],) = _send_bulk_request(cluster, node, [entries[index]])
            break
        except _RequestRejectedError as error:
            probed[index] = _ItemResponse("rejected", *error.args)
    else:
        raise ConnectionError(
            f"{node} refuses every bulk request with status {status}: {message}"
        )
    remaining = iter(
        _split_and_send(
            cluster, node, [e for i, e in enumerate(entries) if i not in probed]
        )
    )
    return [
        probed[index] if index in probed else next(remaining)
        for index in range(len(entries))
    ]


def _receipts(cluster: SearchCluster, batch: str, payload: str) -> Iterator[dict]:
    """Post one payload and yield a result per entry, retrying only transient failures."""
    pending = re.findall(ENTRY_PATTERN, payload)
    if not cluster.mapping_types:
        pending = [re.sub(_TYPE_PATTERN, r"\1", entry) for entry in pending]
    for attempt in cluster.retries:
        node = cluster.nodes[
            (zlib.crc32(batch.encode()) + attempt) % len(cluster.nodes)
        ]
        results = list(zip(pending, _post_entries(cluster, node, pending), strict=True))
        can_retry, pending = attempt < cluster.retries.attempts, []
        for entry, response in results:
            if response is None or (response.outcome == "failed" and can_retry):
                pending.append(entry)
            else:
                entry_text = (
                    entry.partition("\n")[0]
                    if response.outcome == "delivered"
                    else entry
                )
                yield response._asdict() | {"attempts": attempt, "entry": entry_text}
        if not pending:
            return
    raise ConnectionError(f"no usable answer from {', '.join(cluster.nodes)}")


def _to_receipts(outcomes: DataFrame) -> DataFrame:
    quarantine = build_quarantine_column(
        F.nullif("outcome", F.lit("delivered")), "entry"
    )
    return outcomes.select(
        "doc_id", "action", "outcome", "status", "attempts", "error", quarantine
    )


def _with_action_metadata(entries: DataFrame) -> DataFrame:
    parsed = parse_entries(entries.withColumn("whole", F.col("entry")))
    return parsed.drop("target", "body").withColumnRenamed("whole", "entry")


def post_payloads(payloads: DataFrame, cluster: SearchCluster) -> DataFrame:
    """Post stored payloads and return one receipt per entry. Every Spark action reposts them."""
    schema = "given_id string, outcome string, status int, attempts int, error string, entry string"
    coalesced = payloads.select("batch", "payload").coalesce(cluster.connections)
    outcomes = _with_action_metadata(
        flat_map(coalesced, lambda row: _receipts(cluster, **row), schema)
    )
    return _to_receipts(outcomes.withColumn("doc_id", F.coalesce("given_id", "doc_id")))


def _attempt_number(key: str) -> Column:
    return F.dense_rank().over(
        Window.partitionBy(key).orderBy("replied_at", "reply_id")
    )


@contextmanager
def replies_by(replies: DataFrame, key: str) -> Iterator[DataFrame]:
    """Temporarily persist a log with the `index_replies` schema for repeated joins on `key`.

    Only the first `MAX_ATTEMPTS` attempts per non-null key are kept. They are persisted on executor
    disks, partitioned and sorted by `key`, so that joins do not shuffle them again.
    """
    attempts = (
        replies.filter(F.col(key).isNotNull())
        .withColumn("attempts", _attempt_number(key))
        .filter(F.col("attempts") <= MAX_ATTEMPTS)
        .select(key, "reply_id", "replied_at", "request_status", "item_status", "error")
    )
    try:
        yield attempts.persist(StorageLevel.DISK_ONLY)
    finally:
        attempts.unpersist()


def build_receipts_from_log(
    entries: DataFrame, replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Build one receipt per entry from a log with the `index_replies` schema plus `doc_id`.

    Each distinct response for a document is one attempt, ordered by time and then id. An attempt
    uses the item status if the request returned 200, and the request status otherwise. Among the
    first `max_attempts`, the earliest non-null, non-transient status determines the outcome. If
    there is none, the document is marked `failed` with the status and error of its last attempt,
    or with zero attempts if it has no responses.
    """
    status = F.when(F.col("request_status") == 200, F.col("item_status")).otherwise(
        F.col("request_status")
    )
    attempt = F.col("attempts")
    is_final = F.col("status").isNotNull() & ~F.col("status").isin(*TRANSIENT_STATUSES)
    precedence = F.when(is_final, attempt).otherwise(2 * max_attempts + 1 - attempt)
    final_responses = (
        replies.filter(F.col("doc_id").isNotNull())
        .withColumns({"status": status, "attempts": _attempt_number("doc_id")})
        .filter(attempt <= max_attempts)
        .groupBy("doc_id")
        .agg(
            F.min_by(F.struct("status", "attempts", "error"), precedence).alias("reply")
        )
        .select("doc_id", "reply.*")
    )
    already_deleted = (F.col("action") == "delete") & (F.col("status") == 404)
    is_delivered = F.col("status").between(200, 299) | already_deleted
    receipt_columns = {
        "outcome": F.when(is_delivered, "delivered")
        .when(is_final, "rejected")
        .otherwise("failed"),
        "attempts": F.coalesce(attempt, F.lit(0)),
        "error": F.when(is_delivered, None).otherwise(F.col("error")),
    }
    joined = _with_action_metadata(entries).join(final_responses, "doc_id", "left")
    return _to_receipts(joined.withColumns(receipt_columns))


class Delivery:
    """Delivers a directory of bulk files, storing packed `payloads` and `receipts` under `path`.

    The receipts form one stage, partitioned by `sending` and `group`. An interrupted run resumes
    at the first payload group without receipts.
    """

    def __init__(self, bulk: BulkFolder, path: str):
        self.spark = bulk.spark
        self.bulk = bulk
        self.payloads_path = f"{path}/payloads"
        self.receipts_path = f"{path}/receipts"

    def post_all(self, cluster: SearchCluster) -> None:
        """Post all payloads that have no receipts yet, in `sending` order."""
        for number in self.bulk.sendings():
            self.post(number, cluster)

    def post(self, number: int, cluster: SearchCluster) -> None:
        """Pack a `sending` partition using all cores, then post the groups that lack receipts."""
        if is_committed(self.spark, self._receipts(number)):
            return
        task_id, payload_index = (F.split("batch", "-")[i].cast("int") for i in (0, 1))
        group = F.format_string(
            "tasks%06d-turn%04d",
            F.floor(task_id / cluster.connections),
            F.floor(payload_index / cluster.payloads_per_receipt),
        )

        def write_payloads(path: str) -> None:
            payloads = pack_payloads(self.bulk.entries(number))
            write_stage(payloads.withColumn("group", group), path, ["group"])

        packed_dir = f"{self.payloads_path}/sending={number}"
        write_once(self.spark, packed_dir, write_payloads)
        reader = self.spark.read.schema("batch string, payload string")
        for name in files.glob_relative_paths(self.spark, packed_dir, "group=*"):
            self._store(
                post_payloads(reader.parquet(f"{packed_dir}/{name}"), cluster),
                number,
                name,
            )
        files.create(self.spark, f"{self._receipts(number)}/_SUCCESS", b"")

    def record(self, number: int, replies: DataFrame) -> None:
        """Write the receipts for a `sending` partition from a response log, unless they exist."""
        self._store(
            build_receipts_from_log(self.bulk.entries(number), replies),
            number,
            "group=recorded",
        )

    def receipts(self) -> DataFrame:
        """Return all stored receipts, including quarantined ones, with their `sending` number."""
        paths = [self.receipts_path] * files.exists(self.spark, self.receipts_path)
        df = self.spark.read.schema(f"{RECEIPT_SCHEMA}, sending bigint").parquet(*paths)
        return df.drop("group", "rows")

    def _receipts(self, number: int) -> str:
        return f"{self.receipts_path}/sending={number}"

    def _store(self, receipts: DataFrame, number: int, group: str) -> None:
        group_dir = f"{self._receipts(number)}/{group}"
        write_once(self.spark, group_dir, lambda path: write_stage(receipts, path))
