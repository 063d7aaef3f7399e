"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

import pytest

from shelfwork.llm.personal_data import (
    BASE_RECOGNIZERS,
    RECOGNIZERS,
    find_personal_data,
    mask_spans,
    personal_data_spans,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_span_summary_row,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, write_table


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 10 <= len(re.findall("[0-9]", v)) <= 15,
    ),
}


def assert_matches_reference_patterns(spark, input_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        *id_and_counts, serialized_spans = build_span_summary_row(
            doc_id, spans, list(REFERENCE_PATTERNS)
        )
        expected.append(
            (*id_and_counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(personal_data_spans(spark, input_dir).drop("spans"), expected)
    assert all(sum(row[i] for row in expected) for i in range(1, 5))


def test_base_spans_match_reference_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    assert_matches_reference_patterns(spark, sample.path, rows)


def test_base_spans_match_reference_on_fuzzed_text(spark, tmp_path):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(55)",
        "0255.",
        "256.",
        "1.",
        "7",
    ]
    parts += [
        "4111 1111 1111 1111",
        "555 0100",
        "\n",
        "version ",
        "order ",
        "٣",
        "é\U0001f600",
    ]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(parts, k=30))) for n in range(3000)]
    rows += [rows[0], (None, "a@b.cd"), (-1, None), (-2, "")]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    assert_matches_reference_patterns(spark, str(tmp_path), rows)


def detect_spans_by_text(spark, texts):
    rows = sorted(
        collect_dicts(find_personal_data(documents(spark, enumerate(texts)))), key=str
    )
    return {
        row["text"]: [
            (s["kind"], row["text"][s["start"] : s["end"]]) for s in row["spans"]
        ]
        for row in rows
    }


def test_detection_validates_checksums_and_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 now": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "to GB83 WEST 1234 5698 7654 32 now": [],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "4111-1111-1111-1111": [("card", "4111-1111-1111-1111")],
        "4111-1111-1111-1112": [],
        "Visa 4111 1111 1111 1111 12 27": [("card_in_run", "4111 1111 1111 1111")],
        "rows 4111 1111 1111 1111 12 27": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120")],
        "serial 078-05-1120": [],
        "SSN 666-05-1120": [],
        "routing 123456780": [("routing_number", "123456780")],
        "routing 123456789": [],
        "about 123456780 stars": [],
        "Call (202) 555-0100": [("local_phone", "(202) 555-0100")],
        "rows 202 555 0100": [],
        "call +1 202 555 0100": [("phone", "+1 202 555 0100")],
        "from 2001:db8::8a2e:7334.": [("ipv6", "2001:db8::8a2e:7334")],
        "at 10:20:30:40 in a::b::c": [],
    }
    assert detect_spans_by_text(spark, expected) == expected


def test_context_adjusts_score_without_dropping_base_spans():
    ip_recognizer = BASE_RECOGNIZERS[1]
    scores = [
        next(ip_recognizer.find(f"{word} 10.1.2.3"))[3]
        for word in ("Version", "see", "server")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a.", "+1", "a@", "AB12", ":"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 200_000 + "@ x@y.z"
    spans = [span for recognizer in RECOGNIZERS for span in recognizer.find(text)]
    assert ("email", len(text) - 5, len(text), 0.9) in spans


def test_masks_detected_spans(spark):
    rows = [(1, "é write a@b.cd or 1.2.3.4@b.cd!"), (2, None), (3, ""), (4, "nothing")]
    masked = mask_spans(
        find_personal_data(with_colliding_columns(documents(spark, rows)))
    )
    expected = [(1, "é write [EMAIL] or [EMAIL]!"), *rows[1:]]
    assert_same_rows(masked.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(masked)
    assert mask_spans(find_personal_data(documents(spark, []))).isEmpty()
