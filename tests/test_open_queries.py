"""Check error bounds and invariants for queries that are approximate or have multiple valid results."""

import json
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.plans.catalog.subjects import suggest_subjects
from shelfwork.sources.tables import read_table
from tests.expected import guides, harvest
from tests.expected.common import (
    clean_subjects,
    group_rows,
    rank_by_frequency,
    stop_words,
    tokenize,
    parse_xml_root,
)
from tests.expected.topics import tokenize_bibs, neighbour_recall
from tests.support import arrow_table, assert_same_rows, collect_tuples, values


@pytest.mark.queries("approx_distinct_dc_values")
def test_approx_distinct_counts_are_within_five_percent(tables, results):
    distinct_values = {}
    for row in harvest.readable(tables):
        for element, element_values in harvest.values(row["root"]).items():
            for key in (("set", row["set_id"], element), ("all", None, element)):
                distinct_values.setdefault(key, set()).update(
                    filter(None, element_values)
                )
    estimates = {
        row[:3]: row[3] for row in values(results["approx_distinct_dc_values"])
    }
    assert set(estimates) == {
        key for key, value_set in distinct_values.items() if value_set
    }
    for key, estimate in estimates.items():
        assert (
            estimate == pytest.approx(len(distinct_values[key]), rel=0.05, abs=2)
            and estimate >= 1
        )


@pytest.mark.queries("approx_frequent_terms")
def test_frequent_terms_have_no_false_negatives(tables, results):
    counts = Counter(
        token for tokens in tokenize_bibs(tables).values() for token in tokens
    )
    total = counts.total()
    rows = values(results["approx_frequent_terms"])
    assert {term for term, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for term, estimate, total_tokens in rows:
        assert total_tokens == total
        assert counts[term] >= total / 2000 >= abs(estimate - counts[term])


@pytest.mark.queries("approx_record_lengths")
def test_length_quantile_rank_error_is_within_one_percent(tables, results):
    tokens_by_bib = tokenize_bibs(tables)
    bibs_by_library = group_rows(tables["stored_bibs"], lambda row: row["library_code"])
    rows = values(results["approx_record_lengths"])
    assert len(rows) == len(bibs_by_library)
    for library, record_count, max_length, *quantiles in rows:
        lengths = np.array(
            [len(tokens_by_bib[row["bib_id"]]) for row in bibs_by_library[library]]
        )
        assert (record_count, max_length) == (len(lengths), lengths.max())
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert estimate in lengths
            assert np.mean(lengths < estimate) <= probability + 0.01
            assert np.mean(lengths <= estimate) >= probability - 0.01


@pytest.mark.queries("stage_preview")
def test_preview_shows_stored_rows(tables, results):
    bibs_by_id = {
        row["bib_id"]: (row["id"], row["titles"]) for row in tables["stored_bibs"]
    }
    rows = values(results["stage_preview"])
    assert sorted(row[0] for row in rows) == list(
        range(1, min(10, len(bibs_by_id)) + 1)
    )
    assert len({row[1] for row in rows}) == len(rows)
    assert all(row[2:] == (*bibs_by_id[row[1]], len(bibs_by_id)) for row in rows)


@pytest.mark.queries("index_bulk_batches")
def test_every_record_is_in_exactly_one_payload(tables, results):
    action = '{"index":{"_index":"marc","_type":"record"}}'
    expected = {}
    for row in tables["stored_bibs"]:
        fields = ("bib_id", "id", "titles", "subjects", "notes")
        document = {field: row[field] for field in fields if row[field] is not None}
        document_json = json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        expected[row["bib_id"]] = row["id"], len(
            f"{action}\n{document_json}\n".encode()
        )
    rows = results["index_bulk_batches"]
    assert {row["bib_id"]: (row["id"], row["bytes"]) for row in rows} == expected
    assert len(rows) == len(expected)
    for payload in group_rows(rows, lambda row: row["batch"]).values():
        assert len(payload) <= 1000 and sum(row["bytes"] for row in payload) <= 2**20


@pytest.mark.queries("related_records")
def test_related_records_meet_recall_threshold(tables, results):
    vectors = {}
    for row in tables["received_mixtures"]:
        weights = np.array(row["mixture"] or [], dtype=float)
        if len(weights) <= 100 and np.isfinite(weights).all() and (weights >= 0).all():
            if weights.any():
                vectors[row["mixture_id"]] = np.pad(weights, (0, 100 - len(weights)))
    assert neighbour_recall(vectors, values(results["related_records"])) >= 0.9


def predict_subject(examples, terms):
    """Fit the voting model to (subject, terms) examples and apply it to one record's terms."""
    if not terms or not examples:
        return None
    _, majority_subject, majority_count = rank_by_frequency(
        Counter(subject for subject, _ in examples), 1
    )[0]
    feature_matches = [
        (1, [subject for subject, example_terms in examples if term in example_terms])
        for term in terms
    ]
    if len(terms) > 1:
        feature_matches.append(
            (
                len(terms),
                [
                    subject
                    for subject, example_terms in examples
                    if example_terms == terms
                ],
            )
        )
    votes = Counter()
    for term_count, subjects in feature_matches:
        if minority_counts := Counter(
            subject for subject in subjects if subject != majority_subject
        ):
            _, subject, subject_count = rank_by_frequency(minority_counts, 1)[0]
            votes[subject] += round(
                Decimal(repr((subject_count / (len(subjects) + 3) * term_count) ** 2)),
                12,
            )
    majority_prior = majority_count / len(examples)
    candidates = {
        s: vote
        for s, vote in votes.items()
        if float(vote) * (1 - majority_prior) > 2 * majority_prior
    }
    return (
        rank_by_frequency(Counter(candidates), 1)[0][1]
        if candidates
        else majority_subject
    )


def assert_beats_majority_baseline(rows):
    eval_pairs = [row[1:] for row in rows if None not in row]
    if len(eval_pairs) >= 500:
        baseline_correct = max(Counter(subject for subject, _ in eval_pairs).values())
        assert (
            sum(subject == suggestion for subject, suggestion in eval_pairs)
            > baseline_correct
        )


@pytest.mark.parametrize("percent", [10, 33])
def test_suggestions_beat_majority_baseline_with_label_noise(spark, sample, percent):
    is_relabelled = F.pmod(F.xxhash64("bib_id"), F.lit(100)) < percent
    noisy_subjects = F.when(is_relabelled, F.lit(["general"])).otherwise(
        F.col("subjects")
    )
    bibs_df = read_table(spark, sample.path, "stored_bibs").withColumn(
        "subjects", noisy_subjects
    )
    assert_beats_majority_baseline(
        collect_tuples(suggest_subjects(bibs_df, stop_words(sample, "catalog")))
    )


@pytest.mark.queries("subject_suggestions")
def test_suggestions_match_leave_one_out_predictions(tables, results):
    catalog_stop_words = stop_words(tables, "catalog")
    records = {
        row["bib_id"]: (
            next(iter(clean_subjects(row["subjects"])), None),
            set(tokenize(catalog_stop_words, row["titles"], row["notes"])),
        )
        for row in tables["stored_bibs"]
    }
    rows = values(results["subject_suggestions"])
    assert len(rows) == len(records)
    for bib_id, main_subject, suggestion in rows:
        training_examples = [
            record for key, record in records.items() if key != bib_id and record[0]
        ]
        assert main_subject == records[bib_id][0]
        assert suggestion == predict_subject(training_examples, records[bib_id][1])
    assert_beats_majority_baseline(rows)


@pytest.mark.queries("harvest_envelopes")
def test_envelopes_contain_reachable_pages_in_order(tables, results):
    def summarize_record(record):
        identifier = harvest.header_text(record, "identifier")
        return identifier, harvest.is_deleted(record), harvest.values(record)

    expected = []
    pages = harvest.pages(tables)
    for page_no, page in sorted(
        pages, key=lambda p: (p[1]["requested_at"], p[1]["response_id"])
    ):
        contents = [
            *(["listed"] if page_no == 1 else []),
            *map(summarize_record, page["records"]),
            *(error.getAttribute("code") for error in page["errors"]),
        ]
        expected += [
            (page["requested_at"], page["set_id"], content) for content in contents
        ]

    rows = results["harvest_envelopes"]
    assert arrow_table("oai_envelopes", values(rows)).to_pylist() == rows
    actual = {}
    for envelope_id, harvested_at, record, oai_set, error in values(rows):
        if record:
            actual[envelope_id] = (
                harvested_at,
                record["set_id"],
                summarize_record(parse_xml_root(record["document"])),
            )
        elif oai_set:
            actual[envelope_id] = harvested_at, oai_set["id"], "listed"
        else:
            actual[envelope_id] = harvested_at, error["set_id"], error["code"]
    assert actual == dict(enumerate(expected, 1))


@pytest.mark.queries("redirect_targets", "guide_fetch_to_stage", "manifest_repairs")
def test_manifest_repairs_match_fetch_and_redirect_results(tables, results):
    redirects = results["redirect_targets"]
    final_urls = {
        row["url"]: row["final_url"] for row in redirects if row["outcome"] == "found"
    }
    expected = {}
    for row in results["guide_fetch_to_stage"]:
        url, status = row["url"], row["status"]
        if status == 200:
            expected[row["line_id"]] = "ok", url
        elif url in final_urls:
            expected[row["line_id"]] = "moved", final_urls[url]
        elif url is not None and status in (None, 408, 429, 500, 502, 503, 504):
            expected[row["line_id"]] = "retry", url
        else:
            expected[row["line_id"]] = "dead", None
    rows = results["manifest_repairs"]
    assert {
        row["line_id"]: (row["verdict"], row["next_url"]) for row in rows
    } == expected


@pytest.mark.queries("guide_fetch_to_stage", "manifest_extra_columns")
def test_extra_manifest_keys_are_preserved(tables, results):
    lines = {row["line_id"]: row["json_text"] for row in tables["manifest_lines"]}
    pages = {page["line_id"]: page for page in results["guide_fetch_to_stage"]}
    parsed_lines = {line_id: json.loads(lines[line_id]) for line_id in pages}
    known_keys = ("guide_id", "guide_name", "page_id", "page_name", "url")
    extra_keys = sorted(
        set().union(*parsed_lines.values()) - {*known_keys, "content", "words"}
    )

    def serialize_value(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    expected = []
    for line_id, page in pages.items():
        words = guides.words(page["content"])
        extra_values = [
            serialize_value(parsed_lines[line_id].get(key)) for key in extra_keys
        ]
        is_complete = None not in (*map(page.get, known_keys), words, *extra_values)
        expected.append(
            (line_id, page["url"], words, extra_keys, extra_values, is_complete)
        )
    assert_same_rows(values(results["manifest_extra_columns"]), expected)
