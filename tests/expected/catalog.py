"""Brute-force reference implementations of the MARC queries, using MARC-in-JSON records."""

import json
import re
import string
from collections import Counter

from tests.expected.common import (
    NO_PUNCTUATION,
    WHITE_SPACE,
    attribute,
    children,
    first_child,
    group_rows,
    latest,
    leading_text,
    local_name,
    squeezed,
    parse_xml_root,
)

SUBJECT_TAGS = {
    str(tag)
    for tag in (600, 610, 611, 630, 648, 650, 651, *range(653, 659), 662, 690, 691)
} | {"696", "697", "698", "699"}
NOTE_CODES = "500a 502abcgo 505agrt 508a 511a 515a 518a"
EXTENDED_NOTE_CODES = "500a 508a 511a 515a 518a 521ab 530abcd 533abcdefmn 534pabcefklmnt 538aiu 546ab 550a 586a 588a"
LETTERS = set(string.ascii_lowercase)


def parse(marcxml):
    root = parse_xml_root(marcxml, namespaces=False)
    if not root:
        return None
    fields = []
    for node in children(root):
        if local_name(node) == "controlfield":
            fields.append({attribute(node, "tag"): leading_text(node)})
        elif local_name(node) == "datafield":
            subfields = [
                {attribute(s, "code"): leading_text(s)}
                for s in children(node, "subfield")
            ]
            indicators = {name: attribute(node, name) for name in ("ind1", "ind2")}
            fields.append(
                {attribute(node, "tag"): indicators | {"subfields": subfields}}
            )
    leader = first_child(root, "leader")
    return {"leader": leader and leading_text(leader), "fields": fields}


def pairs(mappings):
    return [pair for mapping in mappings for pair in mapping.items()]


def control_values(record, target_tag):
    return [
        v
        for tag, v in pairs(record["fields"])
        if tag == target_tag and isinstance(v, str)
    ]


def data_fields(record, *tags):
    """Return (tag, [(code, value)]) for each data field, filtered by `tags` if any are given."""
    return [
        (tag, pairs(content["subfields"]))
        for tag, content in pairs(record["fields"])
        if isinstance(content, dict) and (not tags or tag in tags)
    ]


def first_value(subfields, target_code):
    return next((value for code, value in subfields if code == target_code), None)


def record_id(record):
    return next(iter(control_values(record, "001")), None)


def title(record):
    for _, subfields in data_fields(record, "245"):
        main_title = first_value(subfields, "a")
        subtitle = first_value(subfields, "b")
        return f"{main_title} {subtitle}" if main_title and subtitle else main_title
    return None


def subject_fields(record):
    fields = data_fields(record, *SUBJECT_TAGS)
    return [
        [value for code, value in subfields if code in LETTERS]
        for _, subfields in fields
    ]


def subjects(record):
    return [value for field in subject_fields(record) for value in field]


def notes(record):
    return [
        first_value(subfields, code)
        for spec in NOTE_CODES.split()
        for _, subfields in data_fields(record, spec[:3])[:1]
        for code in spec[3:]
    ]


def clean_texts(texts):
    return [(text or "").translate(NO_PUNCTUATION).lower() for text in texts]


def text_lists(record):
    return (
        clean_texts([title(record)]),
        clean_texts(subjects(record)),
        clean_texts(notes(record)),
    )


def feed(tables):
    rows = (row | {"record": parse(row["marcxml"])} for row in tables["marc_records"])
    return [row for row in rows if row["record"]]


def file_records(row):
    """Return the raw XML of each record in a file, or None if the file is skipped."""
    if not row["file_path"].endswith(".xml") or "/" in row["file_path"]:
        return None
    text = (row["content"] or b"").decode(errors="replace")
    fragments = re.split(r"(?=<(?:\w+:)?record[\s>/])", text)[1:]
    record_pattern = r"(?s)<[^>]*/>|.*?</(?:\w+:)?record\s*>|.*"
    return [re.match(record_pattern, fragment)[0] for fragment in fragments]


def marc_file_audit(tables):
    for row in tables["marc_files"]:
        texts = file_records(row)
        valid = [text for text in texts or () if parse(text)]
        repaired = sum("\ufffd" in text for text in valid)
        yield row["file_path"], texts is not None, len(valid), len(texts or ()) - len(
            valid
        ), repaired


def iter_loaded_records(tables):
    for row in tables["marc_files"]:
        yield from (
            (row, record) for record in map(parse, file_records(row) or ()) if record
        )


def catalog_load(tables):
    for row, record in iter_loaded_records(tables):
        fields = text_lists(record)
        yield row["file_path"], record_id(record), *fields, [
            t for texts in fields for t in texts
        ]


def stream_catalog_load(tables):
    for row, record in iter_loaded_records(tables):
        file_metadata = row["file_path"], row["library_code"], row["delivered_at"]
        yield *file_metadata, record_id(record), *text_lists(record)


def marc_text_fields(tables):
    for row in feed(tables):
        record = row["record"]
        yield row["entry_id"], record_id(record), title(record), subjects(
            record
        ), notes(record)


def marc_subfields(tables):
    for row in feed(tables):
        for field_no, (tag, content) in enumerate(pairs(row["record"]["fields"]), 1):
            if isinstance(content, str):
                yield row["entry_id"], field_no, 0, tag, None, None, None, content
                continue
            subfields = list(enumerate(pairs(content["subfields"]), 1)) or [
                (0, (None, None))
            ]
            indicators = content["ind1"], content["ind2"]
            for subfield_no, subfield in subfields:
                yield row[
                    "entry_id"
                ], field_no, subfield_no, tag, *indicators, *subfield


def marc_notes_extended(tables):
    codes = {spec[:3]: set(spec[3:]) for spec in EXTENDED_NOTE_CODES.split()}
    for row in feed(tables):
        tagged_notes = [
            (
                tag,
                " ".join(
                    value for code, value in subfields if code in codes[tag] and value
                ),
            )
            for tag, subfields in data_fields(row["record"], *codes)
        ]
        for note_no, note in enumerate((note for note in tagged_notes if note[1]), 1):
            yield row["entry_id"], note_no, *note


def marc_to_json(tables):
    """Yield rows with `marc` as parsed JSON, using an empty key for a missing tag or code."""
    for row in feed(tables):
        record = json.loads(json.dumps(row["record"]).replace('{"null":', '{"":'))
        tags = [tag for tag, _ in pairs(record["fields"])]
        texts = [
            value for _, subfields in data_fields(record) for _, value in subfields
        ]
        yield row["entry_id"], [record], record["leader"], tags, texts


def parse_stored_record(text):
    try:
        items = json.loads(text or "")
    except ValueError:
        return None
    record = items[0] if isinstance(items, list) and items else None
    return (
        record
        if isinstance(record, dict) and isinstance(record.get("fields"), list)
        else None
    )


def marc_from_json(tables):
    for row in tables["marc_json"]:
        record = parse_stored_record(row["marc"])
        fields = (title(record), subjects(record)) if record else (None, None)
        yield row["json_id"], row["id"], record is not None, *fields


def index_ready_json(tables):
    """Yield the latest valid record for each ID, with `body` as parsed JSON."""
    rows = [
        row
        for row in tables["marc_json"]
        if row["id"] and parse_stored_record(row["marc"])
    ]
    for row in latest(
        rows, lambda r: r["id"], lambda r: (r["loaded_at"], r["json_id"])
    ):
        record = parse_stored_record(row["marc"])
        yield row["id"], record, record.get("leader"), [
            tag for tag, _ in pairs(record["fields"])
        ]


def marc_tag_usage(tables):
    for library, rows in group_rows(
        feed(tables), lambda row: row["library_code"]
    ).items():
        usages = (
            (tag, code, row["entry_id"], len(value))
            for row in rows
            for tag, subfields in data_fields(row["record"])
            for code, value in subfields
        )
        for key, group in group_rows(usages, lambda u: u[:2]).items():
            record_count = len({u[2] for u in group})
            lengths = [u[3] for u in group]
            counts = record_count, len(lengths), lengths.count(0), sum(lengths)
            yield library, *key, *counts, record_count / len(rows)


def check_record(record):
    if record is None:
        return {"unreadable": True}
    titles = data_fields(record, "245")
    fields = data_fields(record)
    subfields = [
        subfield for _, field_subfields in fields for subfield in field_subfields
    ]
    return {
        "bad_leader": len(record["leader"] or "") != 24,
        "no_id": not record_id(record),
        "repeated_id": len(control_values(record, "001")) > 1,
        "no_title": not titles or not first_value(titles[0][1], "a"),
        "repeated_title": len(titles) > 1,
        "bad_tag": any(
            not re.fullmatch("[0-9]{3}", t or "") for t, _ in pairs(record["fields"])
        ),
        "bad_code": any(
            not re.fullmatch("[a-z0-9]", code or "") for code, _ in subfields
        ),
        "empty_field": any(not s for _, s in fields)
        or any(not value for _, value in subfields),
    }


def marc_validation(tables):
    for row in tables["marc_records"]:
        for check_name, failed in check_record(parse(row["marcxml"])).items():
            if failed:
                yield row["entry_id"], check_name, row["library_code"]


def current(tables):
    versions = [
        r
        for r in feed(tables)
        if r["library_code"] is not None and record_id(r["record"])
    ]
    latest_versions = latest(
        versions,
        lambda row: (row["library_code"], record_id(row["record"])),
        lambda row: (row["exported_at"], row["entry_id"]),
    )
    return [
        row for row in latest_versions if (row["record"]["leader"] or "")[5:6] != "d"
    ]


def catalog_upsert(tables):
    for row in current(tables):
        key = row["library_code"], record_id(row["record"])
        yield *key, row["entry_id"], row["exported_at"], *text_lists(row["record"])


def catalog_match_groups(tables):
    rows, parents = current(tables), {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for row in rows:
        for _, subfields in data_fields(row["record"], "035"):
            for code, value in subfields:
                if code == "a" and (match_key := value.strip(WHITE_SPACE)) not in (
                    "",
                    "(UNX)0",
                ):
                    parents[find_root(row["entry_id"])] = find_root(match_key)
    for group in group_rows(rows, lambda row: find_root(row["entry_id"])).values():
        ids, libraries = [r["entry_id"] for r in group], {
            r["library_code"] for r in group
        }
        yield from ((entry_id, min(ids), len(ids), len(libraries)) for entry_id in ids)


def subject_heading_counts(tables):
    occurrences = {
        (
            " -- ".join(filter(None, map(squeezed, clean_texts(field)))),
            r["library_code"],
            r["entry_id"],
        )
        for r in current(tables)
        for field in subject_fields(r["record"])
    }
    library_counts = Counter(
        heading for heading, _ in {entry[:2] for entry in occurrences}
    )
    for heading, record_count in Counter(
        entry[0] for entry in occurrences if entry[0]
    ).items():
        yield heading, record_count, library_counts[heading]
