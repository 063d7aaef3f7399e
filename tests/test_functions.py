"""Test column functions against known examples and independent reference implementations."""

import json
import random

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from shelfwork.functions import marc, text
from shelfwork.functions.html import Region, extract_html
from shelfwork.functions.marc_json import to_marc_json
from shelfwork.functions.mixtures import best_topic, top_topics
from shelfwork.functions.oai import dc_map, parse_record
from shelfwork.plans.catalog.fields import parse_stored_json, parse_valid_records
from shelfwork.plans.catalog.load import build_bib_table
from shelfwork.plans.guides.text import PageLayout, extract_page_words
from shelfwork.sources.stop_words import get_built_in_stop_words, read_stop_words
from shelfwork.sources.tables import read_table
from tests.expected.guides import HtmlEventParser
from tests.samples import EDGE_CASE_DC, EDGE_CASE_MARC, LEADER, guide_html, marc_record
from tests.support import collect_dicts, evaluate, table, collect_tuples


@pytest.mark.parametrize(
    ("function", "value", "expected", "for_null"),
    [
        (lambda column: text.boost(column, 2), "a b", "a b a b ", None),
        (text.letters_only, " Café 101\nnotes!", "Caf notes", None),
        (lambda column: text.letters_only(column, r"\p{L}"), "Café 101", "Café", None),
        (text.squeeze, "\t a \n b\xa0 ", "a b\xa0", None),
        (text.strip_punct, "1861-1865 «a_b»’s.", "18611865 «ab»’s", ""),
        (text.tokenize, "Café A_1,b", ["caf", "a_1", "b"], []),
        (lambda column: text.tokenize(column, "unicode"), "ΟΔΟΣ é2", ["οδος", "é"], []),
    ],
)
def test_text_functions(spark, function, value, expected, for_null):
    assert evaluate(spark, [value, None], "string", function) == [expected, for_null]


def test_tokenization_matches_mllib(spark, sample):
    stop_words = get_built_in_stop_words("catalog")
    df = read_table(spark, sample.path, "documents").dropna(subset=["text"])
    for transformer in (
        Tokenizer(inputCol="text", outputCol="pieces"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W"),
        StopWordsRemover(
            inputCol="words", outputCol="kept", stopWords=sorted(stop_words)
        ),
    ):
        df = transformer.transform(df)
    tokens_differ = F.array_remove("pieces", "") != text.tokenize("text", "whitespace")
    filtered_tokens_differ = F.col("kept") != text.remove_stop_words(
        text.tokenize("text"), stop_words
    )
    assert df.filter(tokens_differ | filtered_tokens_differ).isEmpty()


@pytest.mark.parametrize("name", ["catalog", "guides"])
def test_built_in_stop_words_match_stored_lists(spark, sample, name):
    assert get_built_in_stop_words(name) == read_stop_words(spark, sample.path, name)


def test_extracts_dublin_core_fields(spark):
    (fields,) = evaluate(
        spark, [EDGE_CASE_DC], "string", lambda c: dc_map(parse_record(c).elements)
    )
    assert dict(fields) == {
        "title": ' Mills & "Rivers" \\ ',
        "subject": "Rivers",
        "rights": None,
        "type": " ",
        "description": "ab<c>\r\U0001f600",
        "Title": "Other case",
        "index": "no prefix",
        "date.created": "1",
        "format": None,
        "creator": "Deep",
    }


def test_builds_bib_table_from_marcxml(spark):
    records = table(
        spark, "marcxml string", [(EDGE_CASE_MARC,), (marc_record("0100"),)]
    )
    full_row, minimal_row = sorted(
        collect_dicts(build_bib_table(records)), key=lambda row: row["id"]
    )
    assert full_row["id"] == "0099"
    assert full_row["titles"] == ["river towns  a history  "]
    assert full_row["subjects"] == [
        "united states",
        "18611865",
        "cafés",
        "",
        "",
        "cafés",
    ]
    assert full_row["notes"] == ["includes index", "", "", "", "mills"]
    assert minimal_row["all_text"] == [""]
    assert json.loads(minimal_row["marc"]) == [
        {"leader": LEADER, "fields": [{"001": "0100"}]}
    ]


def test_subject_tags_and_note_fields_are_configurable(spark):
    def extract_custom_fields(marcxml):
        record = marc.parse_marcxml(marcxml)
        return F.concat(
            marc.marc_subjects(record, ["647"]), marc.marc_notes(record, {"533": "zq"})
        )

    (values,) = evaluate(spark, [EDGE_CASE_MARC], "string", extract_custom_fields)
    assert values == ["Not a subject", "Not wanted", None]


def test_marc_json_round_trip(spark, sample):
    records = parse_valid_records(read_table(spark, sample.path, "marc_records"))
    json_df = records.select("record", to_marc_json(F.col("record"))).toDF(
        "original", "marc"
    )
    for original, record in collect_tuples(
        parse_stored_json(json_df).select("original", "record")
    ):
        assert original == record


def test_extracts_page_words(spark):
    main = '<div>Old maps</div><script>var s="</div>";</script><!-- ad --><p>caf&eacute; &amp; shop'
    page = guide_html(main, "<h1>Field 101 notes</h1>", "Geology", "Rock maps")
    pages = table(spark, "content string", [(page,)])
    expected = "Geology " * 19 + "Rock maps " * 9 + "Field notesOld maps caf shop"
    assert extract_page_words(pages).first().words == expected
    unboosted_layout = PageLayout(
        subject_copies=1, description_copies=0, region_separator=" ", letters=r"\p{L}"
    )
    assert (
        extract_page_words(pages, unboosted_layout).first().words
        == "Geology Field notes Old maps café shop"
    )


@pytest.mark.parametrize(
    ("drop", "expected"),
    [
        (("script", "style"), "a b c d e f"),
        (("NAV", "script", "style"), "a e f"),
        (("nav", "style"), "a e x<y f"),
        (("br", "nav", "script", "style"), "a e f"),
    ],
)
def test_dropped_elements_are_configurable(spark, drop, expected):
    page = "<main>a<nav>b<nav>c</nav>d</nav><br>e<script>x<y</script><style>z</style>f</main>"

    def extract_main_text(html):
        return extract_html(html, {"text": Region("main")}, drop=drop)["text"]

    assert evaluate(spark, [page], "string", extract_main_text) == [expected]


HTML_FRAGMENTS = [
    *("<div>", "</div>", "</DIV >", "<div id=x>", "<DIV class='a>b' ID=\"x\">"),
    *(
        "<div data-id='x'>",
        '<div id="y" id="x">',
        "<span id='x'>",
        "<p>",
        "</p>",
        "<br/>",
    ),
    *(
        '<a title="<div id=x>">',
        "<!-- </div> -->",
        "<!DOCTYPE html>",
        "<?php 1 ?>",
        "<divx>",
    ),
    *(
        "<script>'</div>'<div id=x></script>",
        "<STYLE a='>'>p{}</Style>",
        "<meta name=m>",
    ),
    *(
        "<meta name=m content='1 &lt; 2'>",
        '<meta content=c\nname = "m"/>',
        "<div id='&#120;'>",
    ),
    *(
        "word",
        " ",
        "\n",
        "&amp;",
        "&amp ",
        "&nbsp;",
        "&#233;",
        "1 < 2",
        ">",
        "it's",
        "é",
    ),
]


def test_html_extraction_matches_stdlib_parser(spark):
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(40))) for _ in range(5000)
    ]
    actual = evaluate(
        spark,
        pages,
        "string",
        lambda c: extract_html(c, {"r": Region("div", "x")}, {"m": "m"}),
    )
    for page, fields in zip(pages, actual, strict=True):
        parser = HtmlEventParser(page)
        assert fields == {"m": parser.meta("m"), "r": parser.region("div", "x")}, page


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<a b='", "<!--", "<![x", "<script>", "&#", "</"]
)
def test_malformed_html_is_parsed_in_linear_time(spark, junk):
    # Synthetic pages that are intentionally malformed.
    pages = [f"<main>start {junk * 100_000}", f"<main>start &#{'9' * 100_000};"]
    actual = evaluate(
        spark, pages, "string", lambda c: extract_html(c, {"r": Region("main")})["r"]
    )
    assert all(text.startswith("start") for text in actual)


def test_escaped_control_characters_are_preserved(spark):
    page = "<p>ab&#1;cd&#x7F;&#xfffe&#0;&#38;#1;&#128;"
    regions = {"p": Region("p")}
    (actual,) = evaluate(
        spark, [page], "string", lambda html: extract_html(html, regions)
    )
    assert actual["p"] == "ab\x01cd\x7f\ufffe\ufffd&#1;€"


def test_ties_are_broken_by_highest_topic_index(spark):
    mixtures = [
        [0.05, 0.4, 0.1, 0.3, 0.15],
        [0.1, 0.3, 0.3, 0.1, 0.2],
        [0.0] * 5,
        [0.7, 0.3],
        None,
    ]
    ranked_topics = evaluate(
        spark, mixtures, "array<double>", lambda c: top_topics(c)["topic"]
    )
    assert ranked_topics == [[1, 3, 4, 2], [2, 1, 4, 3], None, [0, 1], None]
    assert evaluate(spark, mixtures, "array<double>", best_topic) == [
        1,
        2,
        None,
        0,
        None,
    ]
