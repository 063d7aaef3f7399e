"""Tests for document quality rules and host-level filtering."""

from collections import Counter

import numpy as np
import pytest

from shelfwork.llm.quality import (
    SIGNALS,
    check_rules,
    fit_beta_prior,
    host_quality,
    evaluate_hosts,
    keep_quality,
    url_domain,
    add_keep_flags,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    evaluate,
    table,
    collect_tuples,
)


def signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    starts = [n for n, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_signals_match_reference_on_edge_case_text(spark, as_if_large):
    texts = [
        *(
            None,
            "",
            " \n\n \n",
            "one",
            "a b",
            "a a a",
            "a a a a",
            "a b c a b c",
            "a b c",
            "a b c",
        ),
        "x\n\nx\n x\nx\r\n \n \nx",
        "no\u00a0break\x1cfile\x85next\x0b\x0c\U0001f600é \x00 <#>",
        generate_text(1, 400_000) + " " + generate_text(1, 10),
    ]
    checked = check_rules(documents(spark, enumerate(texts)))
    expected = [(n, *signals(text)) for n, text in enumerate(texts)]
    assert_same_rows(checked.select("doc_id", *SIGNALS), expected)


def test_keeps_high_quality_sample_documents(spark, sample):
    rows = {
        row["doc_id"]: row for row in collect_dicts(host_quality(spark, sample.path))
    }
    assert len(rows) == len(sample["documents"])
    for document in sample["documents"]:
        n_words, n_chars, n_symbols, _, n_duplicate_lines, n_repeated_words = signals(
            document["text"]
        )
        failed = n_words < 50 or 100 * n_repeated_words > 50 * n_words
        row = rows[document["doc_id"]]
        assert tuple(row.values())[1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            failed,
        )
        assert not (failed and row["kept"])
    high_quality = [
        rows[label["doc_id"]] for label in sample["labels"] if label["quality"]
    ]
    assert all(row["kept"] or row["base_failed"] for row in high_quality)


def make_host_documents(spark, **counts):
    """Build a documents DataFrame from per-host (failing, passing) document counts."""
    rows = [
        (text, None if host == "unknown" else host)
        for host, (n_failing, n_passing) in counts.items()
        for text in ["too short"] * n_failing + [generate_text(0, 60)] * n_passing
    ]
    return documents(spark, [(n, *row) for n, row in enumerate(rows)])


def test_host_rejection_requires_sufficient_evidence(spark, as_if_large):
    baseline_counts = {f"host{n}": (n % 5 + 2, 30) for n in range(30)}
    edge_case_counts = {
        "farm": (45, 5),
        "unlucky": (2, 1),
        "unknown": (50, 1),
        "hot": (60, 540),
    }
    docs = make_host_documents(spark, **edge_case_counts, **baseline_counts)
    checked = check_rules(docs)
    hosts = evaluate_hosts(checked)
    assert collect_tuples(hosts.filter("NOT host_kept").select("host")) == [("farm",)]
    rates = dict(collect_tuples(hosts.select("host", "host_rate")))
    assert 0.1 < rates["hot"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.9

    flagged = add_keep_flags(checked, hosts)
    kept_counts = dict(collect_tuples(flagged.filter("kept").groupBy("source").count()))
    assert kept_counts == {"unlucky": 1, None: 1, "hot": 540} | dict.fromkeys(
        baseline_counts, 30
    )
    assert flagged.count() == docs.count()


@pytest.mark.parametrize(
    "counts", [{"a": (90, 10)}, {"a": (90, 10), "b": (88, 12)}, {"a": (0, 1)}]
)
def test_keeps_all_hosts_when_failure_rates_are_similar(spark, counts):
    assert keep_quality(make_host_documents(spark, **counts)).count() == sum(
        n for _, n in counts.values()
    )


def test_fit_beta_prior_recovers_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, 5000))
    rows = zip(sizes.tolist(), failures.tolist(), strict=True)
    hosts = table(spark, "documents bigint, failures bigint", rows)
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.08)


def test_kept_rows_are_unchanged(spark):
    valid_text, symbol_text = generate_text(1, 50), generate_text(2, 50).replace(
        " ", "## "
    )
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, None),
        (None, valid_text),
        (2, symbol_text),
        (3, generate_text(3, 49)),
    ]
    docs = with_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "7 kept", "8 N_WORDS"
    )
    filtered = keep_quality(docs)
    assert_same_rows(
        filtered.select("doc_id", "kept", "N_WORDS"),
        [(1, 7, 8), (1, 7, 8), (None, 7, 8)],
    )
    assert_colliding_columns_preserved(filtered)
    checked = check_rules(docs)
    assert_colliding_columns_preserved(add_keep_flags(checked, evaluate_hosts(checked)))


def test_empty_input_produces_empty_output(spark):
    assert keep_quality(documents(spark, [])).isEmpty()


def test_url_domain_extracts_normalized_host(spark):
    domains = {
        "https://example.org": "example.org",
        " HTTP://user:word@WWW.Example.org.:8080/a b?to=x@y.invalid": "example.org",
        "//example.org#top": "example.org",
        "http://news.example.org/": "news.example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "/page?from=http://example.org": None,
        "file:///page": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, list(domains), "string", url_domain) == list(
        domains.values()
    )
