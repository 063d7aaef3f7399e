"""Brute-force reference implementations of the guide page queries."""

import math
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

from tests.expected.common import group_rows, squeezed, stop_words, vocabulary


class HtmlEventParser(HTMLParser):
    """Parse an HTML page into a list of (event type, tag name or text, attributes) tuples."""

    def __init__(self, html):
        super().__init__()
        self.events = [("other", None, None)]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append(
            ("start", tag, {name: value or "" for name, value in reversed(attrs)})
        )

    def handle_endtag(self, tag):
        self.events.append(("end", tag, None))

    def handle_comment(self, data):
        self.events.append(("other", None, None))

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if self.cdata_elem in ("script", "style"):
            return
        if self.events[-1][0] == "text":
            data = self.events.pop()[1] + data
        self.events.append(("text", data, None))

    def meta(self, name):
        for event_type, tag, attributes in self.events:
            if (event_type, tag) == ("start", "meta") and attributes.get(
                "name"
            ) == name:
                return attributes.get("content")
        return None

    def region(self, tag, element_id=None):
        texts, depth = None, 0
        for event_type, value, attributes in self.events:
            if texts is None:
                is_start_tag = (event_type, value) == ("start", tag)
                if is_start_tag and element_id in (None, attributes.get("id")):
                    texts, depth = [], 1
            elif event_type == "text":
                texts.append(value)
            elif value == tag:
                depth += 1 if event_type == "start" else -1
                if depth == 0:
                    break
        return None if texts is None else " ".join(texts)


def parts(html):
    if html is None:
        return None, None, None, None
    page = HtmlEventParser(html)
    return (
        page.meta("DC.Subject"),
        page.meta("DC.Description"),
        page.region("div", "s-lg-guide-header-info"),
        page.region("div", "s-lg-guide-main"),
    )


def letters(text):
    return None if text is None else " ".join(re.findall("[A-Za-z]+", text))


def words(html):
    subject, description, header, main = parts(html)
    if header is None or main is None:
        return None
    return letters(
        f"{subject or ''} " * 19 + f"{description or ''} " * 9 + header + main
    )


def with_extracted_text(rows):
    return [row | {"words": words(row["content"])} for row in rows]


def filter_and_tokenize_pages(tables, rows=None):
    stop_terms = stop_words(tables, "guides")
    return [
        row
        | {
            "tokens": [
                word for word in row["words"].lower().split() if word not in stop_terms
            ]
        }
        for row in with_extracted_text(tables["guide_pages"] if rows is None else rows)
        if None not in row.values()
    ]


def vectorize_pages(pages):
    """Add `counts`, keyed by term ID, to each page in place and return (vocabulary, pages)."""
    term_ids = vocabulary(page["tokens"] for page in pages)
    for page in pages:
        counts = Counter(
            term_ids[token] for token in page["tokens"] if token in term_ids
        )
        page["counts"] = {
            term_id: n for term_id, n in sorted(counts.items()) if n >= 10
        }
    return term_ids, pages


def guide_html_fields(tables):
    for row in tables["guide_pages"]:
        subject, description, *regions = parts(row["content"])
        yield row["fetch_id"], subject, description, *(
            text and squeezed(text) for text in regions
        )


def guide_text_to_stage(tables):
    for row in with_extracted_text(tables["guide_pages"]):
        yield row["fetch_id"], row["guide_id"], row["page_id"], row["words"]


def web_page_text(tables):
    for row in tables["pages"]:
        page = HtmlEventParser(row["html"] or "")
        yield row["page_id"], letters(page.region("title")), letters(
            page.region("article")
        )


def guide_page_losses(tables):
    for site, rows in group_rows(
        with_extracted_text(tables["guide_pages"]), lambda row: row["site"]
    ).items():
        fetched = [row for row in rows if row["content"] is not None]
        parsed = [row for row in fetched if row["words"] is not None]
        valid = [row for row in parsed if None not in row.values()]
        drop_counts = (
            len(rows) - len(fetched),
            len(fetched) - len(parsed),
            len(parsed) - len(valid),
        )
        yield site, len(rows), *drop_counts, len(valid), sum(
            row["words"] == "" for row in valid
        )


def guide_vocabulary(tables):
    token_lists = [page["tokens"] for page in filter_and_tokenize_pages(tables)]
    term_freqs = Counter(token for tokens in token_lists for token in tokens)
    doc_freqs = Counter(token for tokens in token_lists for token in set(tokens))
    for term, term_id in vocabulary(token_lists).items():
        yield term_id, term, term_freqs[term], doc_freqs[term]


def guide_term_counts(tables):
    for page in vectorize_pages(filter_and_tokenize_pages(tables))[1]:
        counts = page["counts"]
        yield page["fetch_id"], len(page["tokens"]), list(counts), list(counts.values())


def count_terms_by_guide(pages):
    return {
        guide_id: Counter(token for page in guide_pages for token in page["tokens"])
        for guide_id, guide_pages in group_rows(
            pages, lambda page: page["guide_id"]
        ).items()
    }


def guide_stop_word_candidates(tables):
    for site, pages in group_rows(
        filter_and_tokenize_pages(tables), lambda page: page["site"]
    ).items():
        guides = list(count_terms_by_guide(pages).values())
        for term, doc_freq in Counter(
            term for counts in guides for term in counts
        ).items():
            if len(guides) >= 2 and 5 * doc_freq >= 4 * len(guides):
                yield site, term, doc_freq, len(guides), sum(
                    counts[term] for counts in guides
                )


def guide_keywords(tables):
    guides = count_terms_by_guide(filter_and_tokenize_pages(tables))
    doc_freqs = Counter(term for counts in guides.values() for term in counts)
    for guide_id, counts in guides.items():
        tfidf = {
            t: n * math.log((len(guides) + 1) / (doc_freqs[t] + 1))
            for t, n in counts.items()
        }
        top_terms = sorted((-round(score, 9), term) for term, score in tfidf.items())[
            :10
        ]
        for rank, (_, term) in enumerate(top_terms, 1):
            yield guide_id, rank, term, counts[term], doc_freqs[term], tfidf[term]


def fetches_by_page(tables):
    rows = with_extracted_text(
        row for row in tables["guide_pages"] if row["page_id"] is not None
    )
    rows.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return group_rows(rows, lambda row: row["page_id"]).items()


def guide_recrawl_merge(tables):
    for page_id, rows in fetches_by_page(tables):
        parsed = [row for row in rows if row["words"] is not None]
        runs = [list(run) for _, run in groupby(parsed, lambda row: row["words"])]
        for version, (first, *duplicates) in enumerate(runs, 1):
            valid_to = runs[version][0]["fetched_at"] if version < len(runs) else None
            period = first["fetched_at"], valid_to
            yield page_id, version, first["words"], first["fetch_id"], *period, 1 + len(
                duplicates
            )


def stream_guide_text(tables):
    for page_id, rows in fetches_by_page(tables):
        parsed = [row for row in rows if row["words"] is not None]
        latest_values = map(
            (parsed[-1] if parsed else {}).get, ("fetch_id", "fetched_at", "words")
        )
        yield page_id, len(rows), len(rows) - len(parsed), *latest_values
