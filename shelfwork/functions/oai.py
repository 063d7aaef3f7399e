"""Parse OAI-PMH response pages and their Dublin Core records.

`from_xml` cannot be used here: it needs every element name in advance, ignores namespaces and
accepts some documents that are not well-formed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.parsing import parse_documents
from shelfwork.functions.text import ASCII_WHITE_SPACE

# The fifteen elements of simple Dublin Core.
DC_ELEMENTS = (
    "contributor",
    "coverage",
    "creator",
    "date",
    "description",
    "format",
    "identifier",
    "language",
    "publisher",
    "relation",
    "rights",
    "source",
    "subject",
    "title",
    "type",
)

# The container element for a record's Dublin Core fields.
_DC_BLOCK = "{http://www.openarchives.org/OAI/2.0/oai_dc/}dc"

PAGE_SCHEMA = (
    "struct<records:bigint,next_token:string,list_size:string,error_code:string>"
)
RECORD_SCHEMA = "struct<identifier:string,datestamp:string,deleted:boolean,elements:map<string,array<string>>>"


class Page(NamedTuple):
    """The pagination and error metadata that a harvester needs from a response."""

    records: int
    next_token: str | None
    list_size: str | None
    error_code: str | None


class ContentExtractor(NamedTuple):
    """Extractor for `verb` responses: `read` maps the root element to a value matching `schema`."""

    verb: str
    read: Callable[[Element], Any]
    schema: str


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_children(parents: Iterable[Element], name: str) -> Iterator[Element]:
    return (
        child for parent in parents for child in parent if _local_name(child) == name
    )


def _find_first_child(parents: Iterable[Element], name: str) -> Element:
    """Return the first child with the given local name, or an empty placeholder element."""
    return next(_iter_children(parents, name), Element(name))


def _get_trimmed_text(element: Element) -> str | None:
    return (element.text or "").strip(ASCII_WHITE_SPACE) or None


def _parse_root(document: str, expected_name: str | None = None) -> Element | None:
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return root if expected_name is None or _local_name(root) == expected_name else None


def _iter_records(root: Element) -> Iterator[Element]:
    return _iter_children(_iter_children([root], "ListRecords"), "record")


def _record(record: Element) -> tuple:
    fields = {
        field
        for block in record.iter(_DC_BLOCK)
        if block is not record
        for field in block
    }
    elements: dict[str, list[str | None]] = {}
    for field in record.iter():
        if field in fields:
            elements.setdefault(_local_name(field), []).append(field.text or None)
    header = _find_first_child([record], "header")
    return (
        _find_first_child([header], "identifier").text,
        _get_trimmed_text(_find_first_child([header], "datestamp")),
        header.get("status") == "deleted",
        list(elements.items()),
    )


def _serialize_record(record: Element) -> str:
    """Serialize a record as a standalone XML document."""
    record.tail = None
    # The serializer recurses once per nesting level.
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + sum(1 for _ in record.iter()))
    try:
        # A parser would read a literal carriage return back as a line feed.
        return ElementTree.tostring(record, encoding="unicode").replace("\r", "&#13;")
    finally:
        sys.setrecursionlimit(original_limit)


def _extract_documents_and_errors(root: Element) -> tuple:
    documents = [
        (
            _find_first_child(_iter_children([record], "header"), "identifier").text,
            _serialize_record(record),
        )
        for record in _iter_records(root)
    ]
    return documents, [
        (error.get("code"), error.text) for error in _iter_children([root], "error")
    ]


def _extract_set_entries(root: Element) -> list[tuple]:
    def get_text(entry: Element, name: str) -> str | None:
        return next((child.text or "" for child in _iter_children([entry], name)), None)

    entries = _iter_children(_iter_children([root], "ListSets"), "set")
    return [
        (get_text(entry, "setSpec"), get_text(entry, "setName")) for entry in entries
    ]


NO_CONTENTS = ContentExtractor("ListRecords", lambda _: None, "boolean")
# Extracts a page's records in order, in the format returned by `parse_record`.
PARSED_RECORDS = ContentExtractor(
    "ListRecords",
    lambda root: list(map(_record, _iter_records(root))),
    f"array<{RECORD_SCHEMA}>",
)
# Extracts a page's records as standalone XML documents, along with its protocol errors.
RECORD_DOCUMENTS = ContentExtractor(
    "ListRecords",
    _extract_documents_and_errors,
    "struct<records:array<struct<id:string,document:string>>,"
    "errors:array<struct<code:string,message:string>>>",
)
SET_ENTRIES = ContentExtractor(
    "ListSets", _extract_set_entries, "array<struct<id:string,name:string>>"
)


def _summary(root: Element, verb: str) -> Page:
    token = _find_first_child(_iter_children([root], verb), "resumptionToken")
    return Page(
        records=sum(1 for _ in _iter_records(root)),
        next_token=_get_trimmed_text(token),
        list_size=token.get("completeListSize"),
        error_code=_find_first_child([root], "error").get("code"),
    )


def read_page(body: str, verb: str = "ListRecords") -> Page | None:
    """Summarize a response body. Return None unless it is well-formed XML with an OAI-PMH root."""
    root = _parse_root(body, "OAI-PMH")
    return None if root is None else _summary(root, verb)


def parse_page(body: Column | str, extractor: ContentExtractor = NO_CONTENTS) -> Column:
    """Parse each response into a `page` and `contents` struct, or null if not an OAI-PMH page."""

    def parse(text: str) -> tuple | None:
        root = _parse_root(text, "OAI-PMH")
        return (
            None
            if root is None
            else (_summary(root, extractor.verb), extractor.read(root))
        )

    return parse_documents(
        body, parse, f"page {PAGE_SCHEMA}, contents {extractor.schema}"
    )


def parse_record(document: Column | str) -> Column:
    """Parse each record's header and Dublin Core fields. Return null for malformed XML.

    `elements` maps the local name of every child of every `oai_dc:dc` block to its values in
    document order. Each value is the child's untrimmed leading text, or null if that is empty.
    """

    def parse(text: str) -> tuple | None:
        root = _parse_root(text)
        return None if root is None else _record(root)

    return parse_documents(document, parse, RECORD_SCHEMA)


def all_values(elements: Column | str, name: str) -> Column:
    """Return all values of an element, or null if it is missing from the record."""
    return F.try_element_at(elements, F.lit(name))


def last_value(elements: Column | str, name: str) -> Column:
    """Return the value of an element's last occurrence, even if that occurrence is empty."""
    return F.element_at(all_values(elements, name), -1)


def dc_map(elements: Column | str) -> Column:
    """Map each element present in the record to its last value."""
    return F.transform_values(elements, lambda _, values: F.element_at(values, -1))


def dc_columns(
    elements: Column | str, names: Iterable[str] = DC_ELEMENTS
) -> list[Column]:
    """Return one column per element name, so the schema does not depend on record order."""
    return [last_value(elements, name).alias(name) for name in names]
