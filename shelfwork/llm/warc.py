"""Read and write web archives (WARC 1.1, ISO 28500)."""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.binary_files import write_files
from shelfwork.llm.warc_records import guess_record_start, iter_records_from
from shelfwork.operators.lookup import lookup
from shelfwork.operators.rows import flat_map
from shelfwork.scratch import materialize_with_metrics, stored
from shelfwork.sources.folders import repartition_by_bytes

RECORD_SCHEMA = (
    "path string, position bigint, record_id string, record_type string, target_uri string, "
    "date string, concurrent_to array<string>, refers_to string, start_line string, "
    "fields array<struct<name:string,value:string>>, payload_bytes bigint, payload_digest string, "
    "payload binary, error string"
)

_HTTP_REQUEST = "application/http; msgtype=request"
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_RANGE_SCAN_SCHEMA = (
    "path string, file_length bigint, start bigint, stop bigint, length bigint, entry bigint, "
    "exit bigint, records bigint"
)


def _record(headers: dict[str, str], block: bytes, gzip_level: int) -> bytes:
    """Encode a record as its own gzip member, so that readers can seek to it."""
    header = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), gzip_level, wbits=31
    )


def _make_record_id(capture_key: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, capture_key + record_type).urn}>"


def _encode_capture(page: dict, date: str, gzip_level: int) -> bytes:
    """Encode a page's response or revisit record and its linked request and metadata records."""
    uri = quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)
    host, path = _HOST_AND_PATH.match(uri).groups("")
    payload = page["payload"]
    response_id = _make_record_id(page["capture"], "response")

    def make_headers(record_type: str, content_type: str) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(page["capture"], record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }

    response_headers = make_headers("response", _HTTP_RESPONSE)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    response_headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    message += b"Content-Length: %d\r\n\r\n" % len(payload)
    if page["original"] in (None, page["capture"]):
        message += payload
    else:
        response_headers["WARC-Type"] = "revisit"
        response_headers["WARC-Profile"] = _REVISIT_PROFILE
        response_headers["WARC-Refers-To"] = _make_record_id(
            page["original"], "response"
        )

    link = {"WARC-Concurrent-To": response_id}
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return (
        _record(
            make_headers("request", _HTTP_REQUEST) | link, request.encode(), gzip_level
        )
        + _record(response_headers, message, gzip_level)
        + _record(
            make_headers("metadata", "application/warc-fields") | link,
            fields.encode(),
            gzip_level,
        )
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as WARC files and return each `path` and `length`.

    `output_dir` must be a new directory. Each page produces a request, a response with the UTF-8
    HTML, and a metadata record with its id. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest id stores the payload, and the others become revisit
    records that refer to it.

    A null `html` is written as empty, a null `url` as `about:blank`, and a null id is omitted.
    Record ids are derived from the page, so duplicate rows produce duplicate records. If different
    pages tie for the highest id, only one stores the payload. Other columns are not archived, and
    empty input writes no files.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.octet_length("payload") >= min_revisit_bytes, F.sha2("payload", 256)
    )
    capture_key = F.to_json(
        F.struct("page_id", "url", F.xxhash64("payload").alias("payload"))
    )
    # Each small page gets its own join key, so it matches no other page and causes no skew.
    url = F.make_valid_utf8("url").alias("url")
    keyed = pages.select("page_id", url, payload.alias("payload")).withColumns(
        {"capture": capture_key, "content": F.coalesce(content_hash, capture_key)}
    )
    canonical_capture = F.max(F.struct("page_id", "capture"))["capture"]
    originals = (
        keyed.groupBy("content")
        .agg(canonical_capture.alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[bytes]:
        return (_encode_capture(page, date, gzip_level) for page in batch.to_pylist())

    captures = lookup(keyed, originals.drop("copies"), ["content"], "left").drop(
        "content"
    )
    return write_files(captures, output_dir, ".warc.gz", encode_batch, file_bytes)


def _scan_range(part: dict) -> Iterator[dict]:
    """Count a range's records from `entry` and find `exit`, the first record offset past it."""
    path, stop = part["path"], part["stop"]
    entry = (
        guess_record_start(path, part["start"], stop)
        if part["entry"] is None
        else part["entry"]
    )
    count, offset = 0, stop
    if entry < stop:
        for offset, _ in itertools.chain(
            iter_records_from(path, entry), [(part["file_length"], None)]
        ):
            if offset is not None and offset >= stop:
                break
            count += 1
    yield part | {"entry": entry, "exit": offset, "records": count}


def _resolve_byte_ranges(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into byte ranges, each with its first record's offset `entry` and index `first`.

    Payload bytes can look like records, so a task can only guess its range's first record boundary.
    The guess is verified if the preceding ranges lead to the same offset. Otherwise the range is
    rescanned.
    """
    start = F.col("start")
    stop = F.col("stop")
    entry = F.col("entry")
    file_length = F.col("file_length")
    ranges = (
        archives.select("path", F.col("length").alias("file_length"))
        .filter(F.col("path").isNotNull() & (file_length > 0))
        .distinct()
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), file_length - 1, F.lit(range_bytes))),
        )
        .withColumn("stop", F.least(start + range_bytes, file_length))
        .withColumns({"length": stop - start, "entry": F.when(start == 0, start)})
    )
    whole_files = ranges.filter(file_length <= range_bytes).withColumn(
        "first", F.lit(0)
    )
    pending = materialize_with_metrics(ranges.filter(file_length > range_bytes))
    if not pending.rows:
        return whole_files

    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_entry = F.least(F.greatest(F.max("exit").over(preceding), start), stop)
    verified = archives.sparkSession.createDataFrame([], _RANGE_SCAN_SCHEMA)
    while pending.rows:
        scanned = stored(
            verified.union(
                flat_map(
                    repartition_by_bytes(pending.table), _scan_range, _RANGE_SCAN_SCHEMA
                )
            )
        )
        checked = scanned.withColumn("reached", expected_entry)
        verified = checked.filter("entry = reached").drop("reached")
        pending = materialize_with_metrics(
            checked.filter("entry != reached").withColumn("entry", F.col("reached"))
        )
    numbered = scanned.withColumn(
        "first", F.coalesce(F.sum("records").over(preceding), F.lit(0))
    )
    return whole_files.unionByName(
        numbered.filter(entry < stop).drop("exit", "records")
    )


def read_records(
    archives: DataFrame, with_payload: bool = True, range_bytes: int = 1 << 31
) -> DataFrame:
    """Read the records of the plain or gzipped WARC files listed in `archives` (`path`, `length`).

    The output follows `RECORD_SCHEMA`. `start_line` and `fields` hold an HTTP message's start line
    and headers, or a metadata record's fields. The payload is the remaining content as stored, and
    its size and hex SHA-1 are computed from the bytes read. A corrupt record or gzip member yields
    a row with only `path`, `position` and `error`, and reading resumes at the next one. Empty files
    have no records, and duplicate file entries count once.

    Tasks stream ranges of `range_bytes`, which does not affect the output. A file with multiple
    ranges is read twice, so the default avoids splitting typical 1 GB archives. Gzip members are
    not splittable, so a file compressed as a single member is read by one task.
    """

    def read_range_records(part: dict) -> Iterator[dict]:
        records = iter_records_from(part["path"], part["entry"])
        for position, (offset, record) in enumerate(records, part["first"]):
            if offset is not None and offset >= part["stop"]:
                return
            if not with_payload:
                record.pop("payload", None)
            yield record | {"path": part["path"], "position": position}

    return flat_map(
        repartition_by_bytes(_resolve_byte_ranges(archives, range_bytes)),
        read_range_records,
        RECORD_SCHEMA,
    )
