"""Brute-force reference implementations of the OAI-PMH harvest queries."""

import re
from collections import Counter
from itertools import pairwise

from tests.expected.common import (
    WHITE_SPACE,
    attribute,
    children,
    first_child,
    group_rows,
    leading_text,
    local_name,
    rank_by_frequency,
    parse_xml_root,
)

OAI_DC = "http://www.openarchives.org/OAI/2.0/oai_dc/"
DC_ELEMENTS = (
    "contributor coverage creator date description format identifier language publisher relation "
    "rights source subject title type"
).split()


def values(record):
    dc_nodes = record.getElementsByTagNameNS(OAI_DC, "dc")
    fields = [
        node for node in record.getElementsByTagName("*") if node.parentNode in dc_nodes
    ]
    return {
        name: [leading_text(node) or None for node in nodes]
        for name, nodes in group_rows(fields, local_name).items()
    }


def get_last_field_values(record):
    return {name: field_values[-1] for name, field_values in values(record).items()}


def header_text(record, name):
    return leading_text(first_child(first_child(record, "header"), name))


def datestamp(record):
    return header_text(record, "datestamp").strip(WHITE_SPACE) or None


def is_deleted(record):
    return attribute(first_child(record, "header"), "status") == "deleted"


def build_page_chains(tables):
    """Return each harvest's reachable pages as response rows merged with their parsed content."""
    chains = {}
    for harvest_id, rows in group_rows(
        tables["oai_responses"], lambda r: r["harvest_id"]
    ).items():
        pages_by_token = {}
        for row in sorted(rows, key=lambda r: (r["requested_at"], r["response_id"])):
            root = parse_xml_root(row["body"]) if row["status"] == 200 else None
            if root and local_name(root) == "OAI-PMH":
                list_records = first_child(root, "ListRecords")
                token = first_child(list_records, "resumptionToken")
                page = {
                    "records": children(list_records, "record") if list_records else [],
                    "errors": children(root, "error"),
                    "next": leading_text(token).strip(WHITE_SPACE) or None,
                    "size": attribute(token, "completeListSize"),
                    "code": attribute(first_child(root, "error"), "code"),
                }
                pages_by_token.setdefault(row["request_token"], row | page)
        chain = chains[harvest_id] = []
        page = pages_by_token.get(None)
        while page and page not in chain:
            chain.append(page)
            page = page["next"] and pages_by_token.get(page["next"])
    return chains


def pages(tables):
    return [
        (no, page)
        for chain in build_page_chains(tables).values()
        for no, page in enumerate(chain, 1)
    ]


def harvest_page_chain(tables):
    for page_no, p in pages(tables):
        yield p["harvest_id"], page_no, p["response_id"], len(p["records"]), p[
            "next"
        ], p["code"]


def harvest_resume_points(tables):
    for harvest_id, chain in build_page_chains(tables).items():
        if not chain:
            yield harvest_id, 0, 0, None, "stopped", None
            continue
        last = chain[-1]
        list_size = chain[0]["size"] or ""
        if last["code"] is not None:
            state = "empty" if last["code"] == "noRecordsMatch" else "error"
        elif last["next"] is None:
            state = "complete"
        else:
            state = (
                "loop"
                if last["next"] in [p["request_token"] for p in chain]
                else "stopped"
            )
        yield (
            harvest_id,
            len(chain),
            sum(len(page["records"]) for page in chain),
            int(list_size) if re.fullmatch(r"-?\d+", list_size) else None,
            state,
            last["next"] if state == "stopped" else None,
        )


def harvest_to_stage(tables):
    for page_no, page in pages(tables):
        for record_no, record in enumerate(page["records"], 1):
            provenance = page["harvest_id"], page_no, record_no, page["set_id"]
            identifier = header_text(record, "identifier") or None
            yield *provenance, identifier, *map(
                get_last_field_values(record).get, DC_ELEMENTS
            )


def listed(fields):
    return sorted(fields), [fields[name] for name in sorted(fields)]


def harvest_to_index(tables):
    for _, page in pages(tables):
        for record in page["records"]:
            yield "cdm/records", *listed(get_last_field_values(record))


def deliveries(tables, distinct=True):
    """Yield each envelope's non-null record struct with its envelope ID and parsed XML `root`."""
    rows = tables["oai_envelopes"]
    for row in {r["envelope_id"]: r for r in rows}.values() if distinct else rows:
        if (record := row["oai_record"]) is not None:
            yield record | {
                "envelope_id": row["envelope_id"],
                "root": parse_xml_root(record["document"]),
            }


def readable(tables, distinct=True):
    return [row for row in deliveries(tables, distinct) if row["root"]]


def stage_to_index(tables):
    for row in readable(tables, distinct=False):
        fields = {
            k: v
            for k, v in get_last_field_values(row["root"]).items()
            if k in DC_ELEMENTS and v
        }
        yield "cdm/resource", row["envelope_id"], *listed(fields)


def oai_record_validation(tables):
    for row in deliveries(tables):
        root = row["root"]
        if not root:
            state = "missing" if row["document"] is None else "malformed"
        elif is_deleted(root):
            state = "deleted"
        else:
            state = "ok" if values(root) else "no_metadata"
        yield row["envelope_id"], row["id"], row["set_id"], state, root and datestamp(
            root
        )


def dc_fields(tables):
    for row in readable(tables, distinct=False):
        for name, value in get_last_field_values(row["root"]).items():
            yield row["envelope_id"], name, value


def dc_all_values(tables):
    for row in readable(tables):
        for name, field_values in values(row["root"]).items():
            for position, value in enumerate(field_values, 1):
                yield row["envelope_id"], name, position, value


def dc_element_profile(tables):
    for set_id, rows in group_rows(readable(tables), lambda row: row["set_id"]).items():
        records = [fields for row in rows if (fields := values(row["root"]))]
        for name in {name for record in records for name in record}:
            value_lists = [record[name] for record in records if name in record]
            non_null = sum(vals[-1] is not None for vals in value_lists)
            max_len = max(len(value or "") for vals in value_lists for value in vals)
            overwritten = sum(len(vals) - 1 for vals in value_lists)
            yield set_id, name, len(
                value_lists
            ), non_null, overwritten, max_len, non_null / len(records)


def group_record_versions(tables):
    rows_with_id = [row for row in readable(tables) if row["id"] is not None]
    rows_with_id.sort(
        key=lambda row: (datestamp(row["root"]) or "", row["envelope_id"])
    )
    return group_rows(rows_with_id, lambda row: row["id"]).values()


def current(tables):
    return [
        versions[-1]
        for versions in group_record_versions(tables)
        if not is_deleted(versions[-1]["root"])
    ]


def dc_incremental_merge(tables):
    for row in current(tables):
        fields = map(
            get_last_field_values(row["root"]).get,
            ("title", "creator", "subject", "date"),
        )
        yield row["id"], row["envelope_id"], row["set_id"], datestamp(
            row["root"]
        ), *fields


def dc_field_changes(tables):
    for versions in group_record_versions(tables):
        for before, after in pairwise(versions):
            old_fields = get_last_field_values(before["root"])
            new_fields = get_last_field_values(after["root"])
            for name in old_fields | new_fields:
                old = old_fields.get(name)
                new = new_fields.get(name)
                if old != new:
                    change = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    ids = after["id"], before["envelope_id"]
                    yield after["envelope_id"], name, *ids, old, new, change


def dc_facets(tables):
    for set_id, rows in group_rows(current(tables), lambda row: row["set_id"]).items():
        records = [values(row["root"]) for row in rows]
        for name in ("subject", "creator", "type", "format", "language", "coverage"):
            counts = Counter()
            for record in records:
                terms = (
                    t
                    for value in record.get(name, ())
                    if value
                    for t in value.split(";")
                )
                counts.update(
                    {term.strip(WHITE_SPACE).lower() for term in terms} - {""}
                )
            yield from (
                (set_id, name, *entry) for entry in rank_by_frequency(counts, 10)
            )


def stream_harvest_to_index(tables):
    for *_, row in group_record_versions(tables):
        if is_deleted(row["root"]):
            yield row["id"], "delete", row["envelope_id"], None, None
        else:
            yield row["id"], "index", row["envelope_id"], *listed(
                get_last_field_values(row["root"])
            )
