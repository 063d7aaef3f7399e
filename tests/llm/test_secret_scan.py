"""Tests for secret detection. All keys and passwords are synthetic test values."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm import randomness
from shelfwork.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
    compute_rejection_thresholds,
)
from shelfwork.llm.secret_scan import find_secrets, secret_spans
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_span_summary_row,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    evaluate,
    table,
    collect_tuples,
    write_table,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def assert_matches_reference_patterns(spark, input_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        ]
        *id_and_counts, serialized_spans = build_span_summary_row(
            doc_id, spans, list(REFERENCE_PATTERNS)
        )
        expected.append(
            (*id_and_counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(secret_spans(spark, input_dir).drop("spans"), expected)


def test_base_spans_match_reference_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    assert_matches_reference_patterns(spark, sample.path, rows)


def test_base_spans_match_reference_on_fuzzed_text(spark, tmp_path, as_if_large):
    parts = [
        "ToKen",
        "api_key",
        "secret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "AKIA",
    ]
    parts += ["0123abcd", "X7Y8Z9Q", "é\U0001f600", "/", "."]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(1500)]
    rows += [rows[0], (1, rows[2][1]), (None, "f" * 16), (-1, None), (-2, "")]
    rows += [(-3, "0123456789abcdef é " * 20_000), (-4, "aB3" * 100_000)]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    assert_matches_reference_patterns(spark, str(tmp_path), rows)


def keys(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_encodings_are_inferred(spark):
    tokens = [*ENCODINGS.values(), "a+b_c"]
    assert evaluate(spark, tokens, "string", infer_encoding) == [*ENCODINGS, None]


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 32), ("base62", 20), ("base64", 200)]
)
def test_p_values_of_random_keys_are_calibrated(spark, encoding, length):
    tests = randomness.uniformity_test, randomness.runs_test, randomness.serial_test

    def compute_p_values(token):
        return F.array(
            *(test(token, F.lit(encoding)) for test in (*tests, randomness_p_value))
        )

    p_values = np.array(
        evaluate(spark, keys(encoding, length, 4000), "string", compute_p_values)
    )
    assert (p_values <= 0.05).mean(axis=0) == pytest.approx([0.05] * 4, abs=0.025)
    assert (p_values <= 0.005).mean(axis=0).max() < 0.015


@pytest.mark.parametrize(
    ("test", "token"),
    [
        (randomness.uniformity_test, "a77a1a71aa717a1177a1a7a11a7a7a17"),
        (randomness.runs_test, "09182736455463728190afbecddcebfa"),
        (randomness.serial_test, "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, test, token):
    assert (
        evaluate(spark, [token], "string", lambda value: test(value, F.lit("hex")))[0]
        < 0.001
    )


def test_rejection_thresholds_match_benjamini_hochberg(spark):
    rng = np.random.default_rng(1)
    strata = {power: (rng.random(300) ** power).round(3) + 0.001 for power in (1, 4, 9)}
    rows = [(power, p) for power, p_values in strata.items() for p in p_values.tolist()]
    expected = {}
    for power, p_values in strata.items():
        expected |= {
            power: p
            for rank, p in enumerate(sorted(p_values), 1)
            if p <= 0.05 * rank / 300
        }
    thresholds = compute_rejection_thresholds(
        table(spark, "stratum int, p_value double", rows), ["stratum"], 0.05
    )
    assert dict(collect_tuples(thresholds)) == expected and 1 not in expected


def test_reports_random_keys_but_not_identifiers(spark):
    secrets = [
        key
        for encoding in ("base62", "base64", "base32")
        for key in keys(encoding, 40, 100)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameInThisDocument",
        "usr/local/lib/python3/site/packages",
        "the-2024-annual-report-of-the-library",
        "XXXXXXXXXXXXXXXX0000000000000000",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433832795",
    ]
    texts = [f"é {token} ." for token in secrets + non_secrets * 50]
    scanned = collect_dicts(find_secrets(documents(spark, enumerate(texts))))
    reported = {
        row["text"][span["start"] : span["end"]]
        for row in scanned
        for span in row["spans"]
        if span["kind"] == "random"
    }
    assert reported <= set(secrets) and len(reported) >= 0.98 * len(secrets)


def test_other_columns_pass_through(spark):
    docs = with_colliding_columns(documents(spark, [(1, "f" * 16)])).withColumn(
        "spans", F.lit(0)
    )
    scanned = find_secrets(docs)
    assert collect_tuples(scanned.select("spans.kind")) == [(["hex"],)]
    assert_colliding_columns_preserved(scanned)
    assert find_secrets(documents(spark, [])).isEmpty()
