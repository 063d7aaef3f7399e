"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

import json
import random

from tests.samples import (
    EDGE_CASE_DC,
    EDGE_CASE_MARC,
    DELETED_LEADER,
    LEADER,
    OAI_DC,
    at,
    marc_collection,
    data_field,
    dc_record,
    envelope,
    guide_html,
    guide_page,
    marc_record,
    oai_error,
    oai_page,
    prefixed,
    dc_record_with_title,
)

WORDS = "mill river map atlas rock cave opera score piano ship harbour trade".split()


def oai_responses():
    record = dc_record_with_title("a", "One")
    tombstone = dc_record(deleted=True)
    requests = [
        (
            1,
            None,
            2,
            200,
            oai_page(dc_record_with_title("late", "Fetched again"), token="x"),
        ),
        (
            1,
            None,
            1,
            200,
            oai_page(EDGE_CASE_DC, tombstone, token=" a&amp;b\n", size=9),
        ),
        (1, "a&b", 3, None, None),
        (1, "a&b", 4, 200, oai_page(record, token="c")[:-5]),
        (1, "a&b", 5, 200, "<html><body>Busy</body></html>"),
        (1, "a&b", 6, 200, oai_page(record, record, token="c")),
        (1, "a&b", 6, 200, oai_page(token="same time, later id")),
        (1, "side", 7, 200, oai_page(record, token="c")),
        (1, "", 7, 200, oai_page(record)),
        (1, "c", 8, 200, oai_page(dc_record(fields=""), token=" ")),
        (2, None, 1, 200, oai_page(record, token="c", size="many")),
        (2, "c", 2, 200, oai_page(record, token="d")),
        (2, "d", 3, 200, oai_page(record, token="c")),
        (3, None, 1, 200, oai_error("noRecordsMatch")),
        (4, None, 1, 200, oai_page(record, token="c")),
        (4, "c", 2, 200, oai_error("badResumptionToken")),
        (5, None, 1, 503, oai_page(record)),
        (5, "c", 2, 200, oai_page(record)),
        (6, None, 1, 200, oai_page(record, token="lost")),
        (6, "lost", 2, 200, None),
        (7, None, 1, 200, oai_page(token="self")),
        (7, "self", 2, 200, oai_page(record, token="self")),
    ]
    set_ids = {1: "007", 2: "a/b=c%", 4: "", 6: "__HIVE_DEFAULT_PARTITION__"}
    return [
        (
            n,
            harvest,
            "https://oai.example",
            set_ids.get(harvest, "maps"),
            token,
            at(hour),
            *rest,
        )
        for n, (harvest, token, hour, *rest) in enumerate(requests, 1)
    ]


def oai_envelopes():
    hot_key_rows = [
        envelope(n, "busy", dc_record_with_title("busy", WORDS[n % 3]), hours=n * 5)
        for n in range(40, 60)
    ]
    return [
        envelope(1, "a", EDGE_CASE_DC),
        envelope(1, "a", EDGE_CASE_DC),
        envelope(2, "a", dc_record_with_title("a", "Older, but later")),
        envelope(3, "b", dc_record_with_title("b", "River map"), set_id=None),
        envelope(4, "b", dc_record("b", "2024-02-01", deleted=True)),
        envelope(
            5, "b", dc_record_with_title("b", "Cannot revive", "2024-01-15T10:00:00Z")
        ),
        envelope(6, "c", dc_record_with_title("c", "Stamped"), set_id=None),
        envelope(7, "c", dc_record_with_title("c", "Not stamped", None)),
        envelope(8, None, dc_record_with_title("d", "No id")),
        envelope(9, "e", None),
        envelope(10, "f", dc_record_with_title("f", "Bare & wrong")),
        envelope(11, "g", dc_record_with_title("g", "Trailing") + "junk"),
        envelope(12, "", dc_record(fields="", datestamp=" "), set_id="Maps"),
        envelope(13, None, None, set_id=None),
        envelope(
            14, "h", f'<d:dc xmlns:d="{OAI_DC}"><title>The root itself</title></d:dc>'
        ),
        envelope(15, "i", ""),
        (20, at(23.99), None, ("maps", "Old name"), None),
        (21, at(24), None, ("maps", " New name"), None),
        (22, at(25), None, ("maps", None), None),
        (23, at(25), None, ("unused", None), None),
        (24, at(25), None, (None, "No id"), None),
        (30, at(1), None, None, ("maps", "timeout", "First")),
        (31, at(2), None, None, ("maps", "timeout", "Same time")),
        (32, at(2), None, None, ("maps", "timeout", None)),
        (32, at(2), None, None, ("maps", "timeout", None)),
        (33, at(-0.0001), None, None, (None, None, "Nameless")),
        (
            34,
            at(999),
            ("j", None, dc_record_with_title("j", "Both")),
            None,
            ("maps", "late", "Both"),
        ),
        (35, at(3), None, None, None),
        *hot_key_rows,
    ]


def manifest_lines():
    def make_line(url, page_id=1):
        fields = {
            "guide_id": 2**63 - 1,
            "guide_name": 'G "é"',
            "page_id": page_id,
            "page_name": "P",
        }
        return json.dumps(fields | {"url": url})

    urls = [
        f"https://a.example/{name}"
        for name in "ok ok flaky down gone empty r1 l1 new".split()
    ]
    lines = [
        *(make_line(url, page_id) for page_id, url in enumerate(urls)),
        *(
            make_line(None),
            make_line("x", 2**63),
            make_line("x", 1.0),
            make_line("x", "7"),
            make_line("x", True),
        ),
        *(
            make_line("x")[:-1],
            make_line("x") + " junk",
            make_line("x") * 2,
            f"[{make_line('x')}]",
            "{},{}",
            "{}]",
        ),
        *(None, "", " \t", "null", "7", "{'url': 'x'}", " {} "),
        '{"URL": "x", "guide_name": 12, "page_name": false, "page_id": -3, "more": [{}]}',
    ]
    return list(enumerate(lines, 1))


def web_responses():
    page = guide_html("river mill " * 12, subject="Geology")
    host = "https://a.example/"
    attempts = [
        (f"{host}ok", 200, None, page),
        (f"{host}ok", 500, None, "Too late"),
        *[(f"{host}flaky", None, None, None)] * 5,
        (f"{host}flaky", 200, None, guide_html("opera " * 10)),
        *[(f"{host}down", None, None, None)] * 6,
        (f"{host}down", 200, None, page),
        (f"{host}gone", 404, None, page),
        (f"{host}empty", 200, None, None),
        *((f"{host}r{hop}", 301, f"{host}r{hop + 1}", None) for hop in range(1, 20)),
        (f"{host}r20", 308, f"{host}ok", None),
        (f"{host}merges", 302, f"{host}r10", None),
        (f"{host}l1", 302, f"{host}l2", None),
        (f"{host}l2", 303, f"{host}l3", None),
        (f"{host}l3", 307, f"{host}l2", None),
        (f"{host}self", 301, f"{host}self", None),
        ("HTTP://B.Example:80?x=/", 301, f"{host}gone", None),
        ("http://b.example#top", 301, f"{host}down", None),
        ("no scheme", 301, "never logged", None),
        ("://", 304, f"{host}ok", None),
        ("", 301, None, None),
    ]
    rows = [
        (
            n,
            url,
            at(n // 2),
            status,
            location,
            None if status else f"failure {n}",
            status and n,
            body,
        )
        for n, (url, status, location, body) in enumerate(attempts, 1)
    ]
    return [*reversed(rows), *rows[2:5]]


def guide_pages():
    edge_case_html = (
        "<!DOCTYPE html><META CONTENT='A &amp; B>, Maps.,, RIVERS' NAME=DC.Subject>"
        '<meta name="DC.Subject" content="Second"><meta name="dc.description" content="Case">'
        '<meta name="DC.Description"><!-- <div id="s-lg-guide-main">hidden -->'
        '<span id="s-lg-guide-main">span</span><div data-id="s-lg-guide-main">look-alike</div>'
        "<DIV title='a>b' ID='s-lg-guide-header-info'><h1>Field 101 notes</h1></DIV >"
        '<div id="s-lg-guide-main"><div>Old</div>maps<script>var s="</div>";</script>'
        "x<!-- </div> -->y<p>caf&eacute;&nbsp;&amp shop 1 < 2 a<3b<style>p{}</style>"
        "<div>never closed</body>end"
    )
    recrawls = [
        (1, "mill"),
        (5, "mill"),
        (3, "river"),
        (3, "<b>river</b>"),
        (7, None),
        (9, "mill"),
    ]
    return [
        guide_page(1, edge_case_html),
        guide_page(2, None),
        guide_page(3, guide_html(main=None, subject="Maps")),
        guide_page(4, guide_html("123", "")),
        guide_page(5, "", site=None),
        guide_page(6, guide_html("the library", subject="Rivers, Maps"), guide_id=None),
        guide_page(
            7, guide_html(" maps", description="Rock maps", subject="Opera"), guide_id=2
        ),
        (
            8,
            3,
            "Guide",
            None,
            None,
            "url",
            "b.example",
            "Desk",
            at(8),
            guide_html(subject="Opera"),
        ),
        *(
            guide_page(
                10 + n,
                guide_html(text, subject="Maps"),
                page_id=10,
                guide_id=4,
                hours=hour,
            )
            for n, (hour, text) in enumerate(recrawls)
        ),
        *(
            guide_page(
                20 + n,
                guide_html(f" {word} desk" * (n + 8)),
                guide_id=n,
                site="c.example",
            )
            for n, word in enumerate(WORDS[:5])
        ),
    ]


def marc_files():
    valid = marc_record("1", data_field("245", "aMill river"))
    malformed = valid.replace("Mill", "&")
    unclosed = valid.removesuffix("</record>")
    contents = {
        "plain.xml": marc_collection(
            EDGE_CASE_MARC, marc_record(None), "<record/>", valid, valid
        ),
        "prefixed.xml": b"\xef\xbb\xbf"
        + marc_collection(prefixed(valid), prefixed(valid, "m21")),
        "lone.xml": valid.replace("<record>", '<record xmlns="urn:marc" >').encode(),
        "broken.xml": marc_collection(malformed, unclosed, valid, "<records/>", valid)[
            :-40
        ],
        "bytes.xml": marc_collection(valid, valid).replace(
            b"Mill", b"M\xff\xe2\x82i\xed\xa0\x80ll", 1
        ),
        "null.xml": None,
        "empty.xml": b"",
        "recordless.xml": marc_collection(),
        **dict.fromkeys(
            ("upper.XML", "old.xml.bak", "held/deep.xml"), marc_collection(valid)
        ),
    }
    return [
        (path, None, at(n), content)
        for n, (path, content) in enumerate(contents.items())
    ]


def marc_records():
    def make_record(control_number, *system_numbers, leader=LEADER):
        fields = data_field(
            "035", *(f"a{text}" for text in system_numbers), "zcancelled"
        )
        return marc_record(
            control_number, fields, data_field("650", "aMaps"), leader=leader
        )

    no_attributes = (
        "<datafield><subfield>x</subfield><subfield/></datafield><controlfield/>"
    )
    chain_ids = [i * 7 % 30 for i in range(30)]
    exports = [
        ("a", 1, EDGE_CASE_MARC),
        (
            "b",
            1,
            prefixed(marc_record("0099", data_field("245", "bOnly b"), leader="short")),
        ),
        (
            None,
            1,
            marc_record(
                "1", data_field("245", "a", "bB"), data_field("245"), leader=None
            ),
        ),
        (
            "a",
            1,
            marc_record("", '<controlfield tag="001">2</controlfield>', no_attributes),
        ),
        (
            "a",
            1,
            marc_record(None, data_field("65", "?x"), data_field("502", "dOnly d")),
        ),
        *(
            ("a", 1, text)
            for text in (None, "", EDGE_CASE_MARC[:-3], EDGE_CASE_MARC + "junk")
        ),
        ("a", 2, make_record("gone", "n1", "n50", leader=DELETED_LEADER)),
        ("a", 1, make_record("gone", "n1", "n50")),
        ("a", 3, make_record("tied", "n50")),
        ("a", 3, make_record("tied", "(UNX)0", "")),
        ("b", 3, make_record("tied", "(UNX)0", " ", "n50")),
        ("c", 1, marc_record("bare")),
        *(("ab"[n % 2], 1, make_record(n, f" n{n}\n", f"n{n + 1}")) for n in chain_ids),
    ]
    return [
        (n, library, at(hour), xml) for n, (library, hour, xml) in enumerate(exports, 1)
    ]


def marc_json():
    fields = [
        {"001": "7"},
        {
            "245": {
                "subfields": [{"b": "more"}, {"a": 'Café "{x}"\n'}],
                "ind2": " ",
                "ind1": "1",
            }
        },
        {
            "650": {
                "ind1": " ",
                "ind2": "0",
                "subfields": [{"a": ""}, {"2": "x"}, {"v": "Maps"}],
            }
        },
        {"651": {"ind1": " ", "ind2": "0", "subfields": []}},
    ]
    valid_json = json.dumps(
        [{"fields": fields, "leader": LEADER, "more": [1.5, None]}, 7], indent=1
    )
    rows = [
        ("007", 1, valid_json),
        ("007", 2, valid_json[:-1]),
        ("7", 1, valid_json),
        ("7", 1, ' [{"fields": []}] '),
        *((None, 1, valid_json), ("", 1, valid_json)),
        *(
            ("x", 1, text)
            for text in (None, "", "[]", "{}", valid_json + "]", '[{"fields": {}}]')
        ),
        *(
            ("x", 1, text)
            for text in ('{"fields": []}', json.dumps(['{"fields": []}']), "[null]")
        ),
    ]
    return [
        (n, record_id, at(hour), marc)
        for n, (record_id, hour, marc) in enumerate(rows, 1)
    ]


def stored_bibs():
    many_subjects = [f"heading {n}" for n in range(150)]
    common_subjects = ["maps", "opera", "x"]
    rng = random.Random(1)
    rows = [
        (
            "007",
            "a",
            1,
            ["Mill_river, CAFÉ 1861-1865"],
            ["Maps.", " maps", None, "Rivers"],
            [""],
        ),
        (
            "007",
            "a",
            1,
            ['Line\nbreak "\\"'],
            ["RIVERS", "maps", "--"],
            [None, "atlas", ""],
        ),
        ("7", None, 2, None, None, None),
        (None, "a", 3, [], ["Opera"], ["the united states"]),
        ("", "b", 4, ["unseen"], ["maps", "A  &\tB"], None),
        ("long", "b", 5, ["mill"], [*many_subjects, "maps"], []),
        ("longer", "b", 5, ["mill"], ["rivers", *many_subjects[40:], "rare"], []),
        ("wordless", "c", 6, ["..."], [], []),
        *(
            (
                f"r{n}",
                "a",
                n % 4,
                rng.choices(WORDS, k=4),
                rng.sample(common_subjects, 2),
                [],
            )
            for n in range(30)
        ),
    ]
    return [(n, r[0], r[1], at(r[2]), *r[3:]) for n, r in enumerate(rows, 1)]


def received_mixtures():
    invalid = [
        None,
        [],
        [0.0] * 100,
        [0.1] * 101,
        [1.0, None],
        [1.0, -0.1],
        [float("nan")],
    ]
    valid = [
        [0.1, 0.3, 0.3, 0.1, 0.2],
        [0.7, 0.3],
        [0.01] * 100,
        [0.0, 2.0, -0.0, 0.0, 0.0],
    ]
    mixtures = [*valid * 4, *invalid, [1.0, float("inf")]]
    ids = ["r1", "r2", None, "r3", "r4"]
    years = [1999, 2000, None, -5]
    return [
        (n, ids[n % 5], [None, "a", "b"][n % 3], years[n % 4], mixture)
        for n, mixture in enumerate(mixtures, 1)
    ]


def saved_model():
    rng = random.Random(2)
    terms = [*WORDS[:-2], "maps", "the", "never"]
    weights = [0.01, 0.02, 4.0, 9.0]
    return [
        (9 * n + 5, term, rng.choices(weights, k=100)) for n, term in enumerate(terms)
    ]


def stop_terms():
    stop_lists = {
        "english": "the a of",
        "catalog": "united states a",
        "guides": "library",
        "x": "mill",
    }
    return [
        (name, term) for name, terms in stop_lists.items() for term in terms.split()
    ]


def index_replies():
    throttled = (200, 429, "Full")
    accepted = (200, 201, None)
    truncated = (200, None, "Cut off")
    retry_histories = [
        [(200, 200, "A copy lags"), (200, 400, "Too late")],
        [(None, None, "Timed out"), (504, 201, None), truncated, accepted],
        [(200, 404, "Not there")],
        [*[throttled] * 5, accepted],
        [*[throttled] * 6, accepted],
        [throttled, (503, None, "")],
        [(413, None, "Too large"), accepted],
        [truncated],
        [],
    ]
    responses = [
        (*ids, at(attempt // 2), *response)
        for n in range(200)
        for ids in ((n, None), (None, n), (None, None))
        for attempt, response in enumerate(retry_histories[n % len(retry_histories)])
    ]
    rows = [(response_id, *response) for response_id, response in enumerate(responses)]
    return [*reversed(rows), *rows[::3]]


def documents():
    texts = [
        None,
        "",
        "The ...",
        "Été d'été été, mill_race 42",
        "ÉTÉ été mill",
        "mill river",
    ]
    return [
        (n, text, ["fr", None][n % 4 // 3], "s", 0) for n, text in enumerate(texts * 3)
    ]


def pages():
    texts = [
        None,
        "",
        "<TITLE>Tom &amp Jerry 2</TITLE><article>a<article>b</article>c</article>d<article>e",
        "<title>12</title><script>'<article>'</script><article>caf&eacute;s<!-- x -->y<p>z",
    ]
    return [(n, None, html) for n, html in enumerate(texts)]


ROW_BUILDERS = {
    builder.__name__: builder
    for builder in (
        oai_responses,
        oai_envelopes,
        manifest_lines,
        web_responses,
        guide_pages,
        marc_files,
        marc_records,
        marc_json,
        stored_bibs,
        received_mixtures,
        saved_model,
        stop_terms,
        index_replies,
        documents,
        pages,
    )
}
