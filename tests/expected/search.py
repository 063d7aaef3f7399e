"""Brute-force reference implementations of the cross-source queries."""

from collections import Counter

from tests.expected import catalog, guides, harvest
from tests.expected.common import clean_subjects, group_rows, latest


def extract_page_subjects(row):
    return clean_subjects((guides.parts(row["content"])[0] or "").split(","))


def unified_search_documents(tables):
    for row in catalog.current(tables):
        subjects = clean_subjects(catalog.subjects(row["record"]))
        yield "catalog", row["entry_id"], catalog.title(row["record"]), sorted(subjects)
    for row in harvest.current(tables):
        fields = harvest.values(row["root"])
        raw_subjects = [
            s for value in fields.get("subject", ()) if value for s in value.split(";")
        ]
        title = fields.get("title", [None])[-1]
        yield "harvest", row["envelope_id"], title, sorted(clean_subjects(raw_subjects))
    fetched = [
        r for r in tables["guide_pages"] if None not in (r["page_id"], r["content"])
    ]
    for row in latest(
        fetched, lambda r: r["page_id"], lambda r: (r["fetched_at"], r["fetch_id"])
    ):
        yield "guide", row["fetch_id"], row["page_name"], sorted(
            extract_page_subjects(row)
        )


def subject_coverage_by_source(tables):
    documents = unified_search_documents(tables)
    counts = Counter(
        (s, source) for source, _, _, subjects in documents for s in subjects
    )
    for subject in {subject for subject, _ in counts}:
        n_catalog, n_harvest, n_guide = (
            counts[subject, s] for s in ("catalog", "harvest", "guide")
        )
        yield subject, n_catalog, n_harvest, n_guide, n_guide == 0 and n_catalog + n_harvest >= 5


def guide_reading_lists(tables):
    bibs_with_id = [row for row in tables["stored_bibs"] if row["id"]]
    bibs = [
        (
            set(clean_subjects(row["subjects"])),
            row["loaded_at"],
            row["bib_id"],
            row["id"],
        )
        for row in latest(
            bibs_with_id, lambda r: r["id"], lambda r: (r["loaded_at"], r["bib_id"])
        )
    ]
    pages = [row for row in tables["guide_pages"] if row["guide_id"] is not None]
    for guide_id, rows in group_rows(pages, lambda row: row["guide_id"]).items():
        guide_subjects = {
            subject for row in rows for subject in extract_page_subjects(row)
        }
        matches = [
            (len(subjects & guide_subjects), *bib)
            for subjects, *bib in bibs
            if subjects & guide_subjects
        ]
        for rank, (overlap, _, *bib) in enumerate(
            sorted(matches, reverse=True)[:10], 1
        ):
            yield guide_id, rank, *bib, overlap


def stream_harvest_delivery(tables):
    unique_replies = {row["reply_id"]: row for row in tables["index_replies"]}.values()
    sorted_replies = sorted(
        unique_replies, key=lambda row: (row["replied_at"], row["reply_id"])
    )
    replies_by_envelope = group_rows(sorted_replies, lambda row: row["envelope_id"])
    for doc_id, action, envelope_id, *_ in harvest.stream_harvest_to_index(tables):
        outcome = "failed", None, 0, None
        for attempt, reply in enumerate(replies_by_envelope[envelope_id][:6], 1):
            status = reply[
                "item_status" if reply["request_status"] == 200 else "request_status"
            ]
            if status in range(200, 300) or (action, status) == ("delete", 404):
                outcome = "delivered", status, attempt, None
                break
            if status not in (None, 408, 429, 500, 502, 503, 504):
                outcome = "rejected", status, attempt, reply["error"]
                break
            outcome = "failed", status, attempt, reply["error"]
        yield doc_id, action, envelope_id, *outcome
