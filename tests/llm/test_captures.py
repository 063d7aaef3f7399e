"""Tests for writing and reading WARC files and assembling their records into captures."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfwork.llm.binary_files import list_files, write_files
from shelfwork.llm.captures import (
    flatten_captures,
    assemble_captures,
    metadata_field,
    page_captures,
)
from shelfwork.llm.warc import read_records, write_archives
from tests.llm.corpus import assert_matches_sql, generate_text
from tests.support import assert_same_rows, table, collect_tuples, write_table

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\x00"
)
EDGE_CASE_PAGES = [
    *((n, f"http://a.invalid/{n}", "é" * 500) for n in range(100)),
    *((n, "http://a.invalid/small", "x" * 999) for n in (100, 101)),
    (102, None, None),
    (103, "", ""),
    (104, "http://[broken/a b\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADER),
    (-105, "https://user@é.invalid:8080?q#part", generate_text(1, 500_000)),
]


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(spark, page_captures, sample.path, "pages")


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql(spark, tmp_path, as_if_large, pages):
    write_table(tmp_path / "pages.parquet", "pages", pages)
    rows = assert_matches_sql(spark, page_captures, tmp_path, "pages")
    assert sum(row["refers_to"] == 99 for row in rows) == (99 if pages else 0)


def test_payloads_round_trip_through_standard_warc_files(spark, tmp_path):
    output_dir = tmp_path / "a b%20é"
    pages = EDGE_CASE_PAGES[99:]
    timestamp = datetime(2024, 5, 6, tzinfo=UTC)
    files_df = write_archives(
        table(spark, "pages", pages), str(output_dir), timestamp, file_bytes=1
    )
    assert_same_rows(files_df, list_files(spark, str(output_dir)))
    assert files_df.count() == len(pages)

    captures_df = assemble_captures(read_records(files_df))
    assert_same_rows(
        captures_df.select(
            metadata_field("page-id"), "response.date", "response.payload"
        ),
        [
            (str(page_id), "2024-05-06T00:00:00Z", (html or "").encode())
            for page_id, _, html in pages
        ],
    )
    for path in output_dir.glob("*.warc.gz"):
        first_member = zlib.decompressobj(31).decompress(path.read_bytes())
        assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        assert first_member.endswith(b"\r\n\r\n") and b"200 OK" not in first_member
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", pages), str(output_dir))


def test_handles_duplicate_and_null_page_ids(spark, tmp_path):
    html = "x" * 1000
    rows = [
        (2, "a", html),
        (2, "a", html),
        (2, "b", html),
        (None, "c", html),
        (1, "d", html),
    ]
    pages_df = table(spark, "pages", rows).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    captures_df = assemble_captures(
        read_records(write_archives(pages_df, str(tmp_path / "out")))
    )
    assert_same_rows(
        flatten_captures(captures_df).select(
            "page_id", "target_uri", "refers_to", "payload_bytes"
        ),
        [
            (2, "a", 2, 1000),
            (2, "b", None, 1000),
            (None, "c", 2, 1000),
            (1, "d", 2, 1000),
        ],
    )


def test_files_from_failed_write_are_not_listed(spark, tmp_path):
    def encode_then_fail(batch):
        yield b"written"
        raise RuntimeError("made-up crash")

    with pytest.raises(PythonException, match="made-up crash"):
        write_files(
            spark.range(2),
            str(tmp_path / "out"),
            ".bin",
            encode_then_fail,
            file_bytes=1,
        )
    assert (
        list((tmp_path / "out").glob("_*.bin"))
        and list_files(spark, str(tmp_path)).isEmpty()
    )


def record(warc_type, record_id, *concurrent_ids, block="text"):
    links = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}Content-Length: {len(block)}"
    return f"WARC/1.0\r\n{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_links_concurrent_records_in_both_directions_across_files(
    spark, tmp_path, as_if_large
):
    records = [
        record("warcinfo", "info"),
        *(
            record("request", "q1", "r1"),
            record("response", "r1"),
            record("metadata", "m1", "r1"),
        ),
        *(
            record("request", "q2"),
            record("response", "r2", "q2"),
            record("metadata", "m2", "q2"),
        ),
        *(record("metadata", "m3", "r2", "q2"), record("metadata", "m4", "r2", "r1")),
        *(record("request", "q1", "r1"), record("response", "r1")),
        *(record("resource", "r3"), record("request", "lost", "absent")),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    captures_df = assemble_captures(read_records(list_files(spark, str(tmp_path))))
    assert_same_rows(
        captures_df.selectExpr(
            "response.record_id a", "requests.record_id b", "metadata.record_id c"
        ),
        [
            ("<r1>", ["<q1>"], ["<m1>", "<m4>"]),
            ("<r2>", ["<q2>"], ["<m2>", "<m3>"]),
            ("<r3>", [], []),
            (None, ["<lost>"], []),
        ],
    )


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n}", "r") for n in range(500)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([record("response", "r"), *metadata_records])
    )
    captures_df = assemble_captures(read_records(list_files(spark, str(tmp_path))), 50)
    rows = sorted(
        collect_tuples(
            captures_df.select("part", "response.record_id", F.size("metadata"))
        )
    )
    assert [row[1] for row in rows] == ["<r>", *[None] * (len(rows) - 1)]
    assert sum(row[2] for row in rows) == 500 and max(row[2] for row in rows) < 80


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    # Synthetic archives, deliberately corrupted.
    first = record("response", "first")
    last = record("response", "last", block=generate_text(1, 99))
    (tmp_path / "cut.warc").write_bytes(first + last[:-20])
    (tmp_path / "length.warc").write_bytes(first.replace(b": 4", b": four") + last)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(last)[:-40]
    )
    (tmp_path / "junk.warc.gz").write_bytes(b"no gzip data at all")
    records_df = read_records(list_files(spark, str(tmp_path)))
    file_name = F.substring_index("path", "/", -1)
    assert sorted(
        collect_tuples(
            records_df.select(file_name, "position", "record_id", F.isnull("error"))
        )
    ) == [
        ("cut.warc", 0, "<first>", True),
        ("cut.warc", 1, None, False),
        ("cut.warc.gz", 0, "<first>", True),
        ("cut.warc.gz", 1, None, False),
        ("junk.warc.gz", 0, None, False),
        ("length.warc", 0, None, False),
        ("length.warc", 1, "<last>", True),
    ]


def test_reader_resumes_after_corrupt_gzip_member(spark, tmp_path):
    members = [
        gzip.compress(record("response", n, block=generate_text(n, 99)))
        for n in range(5)
    ]
    # Synthetic gzip members, deliberately corrupted.
    members[1] = members[1][:60] + bytes(20) + members[1][80:]
    members[3] = b"junk" + members[3] + bytes(50)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    files_df = list_files(spark, str(tmp_path))
    records_df = read_records(files_df.union(files_df)).orderBy("position")
    record_ids = [
        record_id for (record_id,) in collect_tuples(records_df.select("record_id"))
    ]
    assert record_ids == ["<0>", None, "<2>", None, "<3>", "<4>"]


@pytest.mark.parametrize("range_bytes", [333, 5000])
def test_byte_range_reads_match_whole_file_reads(spark, tmp_path, range_bytes):
    def build_binary_record(record_id, content):
        header = f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(content)}\r\n\r\n"
        return header.encode() + content + b"\r\n\r\n"

    # Synthetic edge cases: nested archives, an incorrect Content-Length and a corrupt gzip member.
    inner = [
        record("response", f"inner{n}", block=generate_text(n, 30)) for n in range(40)
    ]
    records = [record("response", n, block=generate_text(n, 7 * n)) for n in range(60)]
    records[10] = build_binary_record("plain", b"".join(inner))
    records[20] = build_binary_record("gzipped", b"".join(map(gzip.compress, inner)))
    records[30] = build_binary_record(
        "boastful", b"WARC/1.1\r\nContent-Length: 9000\r\n\r\n" * 200
    )
    members = [gzip.compress(record_bytes, compresslevel=0) for record_bytes in records]
    members[40] = members[40][:-8] + bytes(8)
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(b"".join(records), compresslevel=0)
    )
    (tmp_path / "small.warc").write_bytes(records[0])

    files_df = list_files(spark, str(tmp_path))
    expected = collect_tuples(read_records(files_df))
    split_df = read_records(files_df, range_bytes=range_bytes)
    assert len(expected) == 3 * 60 + 1
    assert_same_rows(split_df, expected)
    partitions_df = split_df.select(
        "path", F.spark_partition_id().alias("task")
    ).distinct()
    assert partitions_df.filter(F.col("path").endswith("members.warc.gz")).count() > 1
