"""Read the records of a single WARC file, starting from any record boundary."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from shelfwork.sources.folders import resolve_filesystem

_VERSION = b"WARC/"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_BYTES = _BUFFER_BYTES = 1 << 20
# Compressed bytes to inflate at a time. A chunk can expand by a factor of about 1000.
_CHUNK_BYTES = 1 << 14


class _GzipMemberReader(io.RawIOBase):
    """A decompressed stream of consecutive gzip members, starting at the file's current position.

    The current member starts at `file_offset` in the compressed file and at `content_offset` in the
    decompressed stream.
    """

    def __init__(self, file: BinaryIO):
        self.file_offset = file.tell()
        self.content_offset = 0
        self._pieces = self._inflate(file)
        self._held = memoryview(b"")
        self._given = 0

    def _inflate(self, file: BinaryIO) -> Iterator[bytes]:
        inflater = None
        # Align chunks so that corruption surfaces at the same record wherever reading started.
        while chunk := file.read(_CHUNK_BYTES - file.tell() % _CHUNK_BYTES):
            while chunk := chunk if inflater else chunk.lstrip(b"\0"):
                if inflater is None:
                    inflater = zlib.decompressobj(_GZIP_FORMAT)
                    self.file_offset, self.content_offset = (
                        file.tell() - len(chunk),
                        self._given,
                    )
                if content := inflater.decompress(chunk):
                    yield content
                chunk = inflater.unused_data
                inflater = None if inflater.eof else inflater
        if inflater:
            raise zlib.error("the file ends inside a gzip member")

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._given

    def readinto(self, buffer: memoryview) -> int:
        pending = self._held or memoryview(next(self._pieces, b""))
        count = min(len(buffer), len(pending))
        buffer[:count], self._held = pending[:count], pending[count:]
        self._given += count
        return count


def _parse_header_fields(header: bytes) -> list[tuple[str, str]]:
    """Parse `name: value` lines, unfolding continuation lines and lowercasing names."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def _read_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after its version line."""
    header_lines = []
    while (line := stream.readline(_LINE_BYTES)).strip(b"\r\n"):
        header_lines.append(line)
    fields = _parse_header_fields(b"".join(header_lines))
    headers = dict(fields)
    if not re.fullmatch("[0-9]{1,9}", length := headers.get("content-length", "")):
        return {"error": "no usable Content-Length"}
    if len(payload := stream.read(int(length))) < int(length):
        return {"error": "the file ends inside a record"}

    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "fields": [],
    }
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        message, payload = [*_BLANK_LINE.split(payload, maxsplit=1), b""][:2]
        start_line, _, http_headers = message.partition(b"\n")
        record["start_line"] = start_line.strip().decode(errors="replace")
        record["fields"] = _parse_header_fields(http_headers)
    elif content_type.startswith("application/warc-fields"):
        record["fields"], payload = _parse_header_fields(payload), b""
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _open(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _inflates_to_record(member: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_FORMAT).decompress(member, len(_VERSION))
            == _VERSION
        )
    except zlib.error:
        return False


def guess_record_start(uri: str, start: int, stop: int) -> int:
    """Return the offset of the first apparent record in a byte range, or `stop` if there is none.

    The match may be a false positive inside another record's payload.
    """
    is_gzipped = uri.endswith(".gz")
    with _open(uri) as file:
        for offset in range(start, stop, _BUFFER_BYTES):
            file.seek(offset)
            block = file.read(_BUFFER_BYTES + _CHUNK_BYTES)
            for match in re.finditer(_GZIP_MAGIC if is_gzipped else _VERSION, block):
                pos = match.start()
                if not is_gzipped or _inflates_to_record(
                    block[pos : pos + _CHUNK_BYTES]
                ):
                    return min(offset + pos, stop)
    return stop


def _iter_plain_records(stream: BinaryIO) -> Iterator[tuple[int, dict]]:
    while line := stream.readline(_LINE_BYTES):
        if line.startswith(_VERSION):
            yield stream.tell() - len(line), _read_record(stream)


def _iter_gzipped_records(
    reader: _GzipMemberReader,
) -> Iterator[tuple[int | None, dict]]:
    stream = io.BufferedReader(reader, _BUFFER_BYTES)
    while line := stream.readline(_LINE_BYTES):
        if line.startswith(_VERSION):
            is_member_start = stream.tell() - len(line) == reader.content_offset
            yield reader.file_offset if is_member_start else None, _read_record(stream)


def iter_records_from(uri: str, start: int) -> Iterator[tuple[int | None, dict]]:
    """Yield `(offset, record)` pairs from byte `start`, where `offset` is a valid resume point.

    The offset is None for a record in the middle of a gzip member. A corrupt member yields a record
    with only an `error`, and reading resumes at the next member that starts with a record.
    """
    with _open(uri) as file:
        length = file.seek(0, io.SEEK_END)
        file.seek(start)
        if not uri.endswith(".gz"):
            yield from _iter_plain_records(file)
            return
        while True:
            reader = _GzipMemberReader(file)
            try:
                yield from _iter_gzipped_records(reader)
                return
            except zlib.error as error:
                yield None, {"error": str(error)}
                file.seek(guess_record_start(uri, reader.file_offset + 1, length))
