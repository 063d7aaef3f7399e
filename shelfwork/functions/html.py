"""Extract meta tags and the text of selected regions from HTML pages.

Pages are tokenized into text and markup with a single regular expression, which never fails on
malformed markup and is several times faster than building a DOM tree.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column

from shelfwork.functions.parsing import parse_documents

# Raw text elements: their content is code, so `<` does not start a tag.
CODE_ELEMENTS = ("script", "style")
# Elements that have neither content nor an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>?"""
_CODE = "|".join(
    rf"{name}(?=[\s/>]){_TAG_REST}.*?(?=</{name}[\s/>]|\Z)" for name in CODE_ELEMENTS
)
_DECLARATION = r"[!?/][^>]*+>?"
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE

# Captures each markup token and its tag name. End tag names include the leading slash.
_MARKUP = re.compile(
    rf"(<(?=(/?[a-z][^\s/>]*+|))(?:{_COMMENT}|{_CODE}|/?[a-z]{_TAG_REST}|{_DECLARATION}))",
    _FLAGS,
)
_START_TAG = re.compile(rf"<[^\s/>]*+({_TAG_REST})", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", _FLAGS
)
_NUMERIC_REFERENCE = re.compile(r"&#(?:(\d{1,99}+)(?!\d)|x([\da-f]++));?", _FLAGS)


class Region(NamedTuple):
    """Selector for the first element in a page with the given tag name and optional id."""

    tag: str
    id: str | None = None


def _preserve_control_character(reference: re.Match) -> str:
    """Decode a control character or noncharacter that browsers keep but `unescape` would drop."""
    if unescape(reference[0]):
        return reference[0]
    return chr(int(reference[1]) if reference[1] else int(reference[2], 16))


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _NUMERIC_REFERENCE.sub(_preserve_control_character, text)
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _get_attribute(start_tag: str, name: str) -> str | None:
    for match in _ATTRIBUTE.finditer(_START_TAG.match(start_tag)[1]):
        if match[1].lower() == name:
            return _decode_entities(match[2] or match[3] or match[4] or "")
    return None


def _extract_meta_contents(html: str, names: Collection[str]) -> list[str | None]:
    """Return the content of the first meta tag for each name, stopping once all are found."""
    contents, missing = {}, set(names)
    tags = (match[1] for match in _MARKUP.finditer(html) if match[2].lower() == "meta")
    while missing and (tag := next(tags, None)):
        if (name := _get_attribute(tag, "name")) in missing:
            missing.remove(name)
            contents[name] = _get_attribute(tag, "content")
    return [contents.get(name) for name in names]


class _TokenizedPage:
    """A page stored as parallel lists of markup tokens, tag names and the text after each token."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self.markup = tokens[1::3]
        self.names = [name.lower() for name in tokens[2::3]]
        self.texts = tokens[3::3]

    def end_of(self, start: int) -> int:
        """Return the index of the matching end tag, or the token count if there is none.

        Only tags with the same name affect nesting depth, so other unclosed tags are harmless.
        """
        tag, depth = self.names[start], 0
        depth_deltas = {tag: 1, f"/{tag}": -1}
        for index in range(start, len(self.names)):
            depth += depth_deltas.get(self.names[index], 0)
            if depth == 0:
                return index
        return len(self.names)

    def text_nodes(self, start: int, drop: Collection[str]) -> Iterator[str]:
        skip_until = start
        for index in range(start, self.end_of(start)):
            if index < skip_until:
                continue
            if self.names[index] in drop:
                skip_until = self.end_of(index)
            elif self.names[index] in CODE_ELEMENTS:
                yield _START_TAG.sub("", self.markup[index], count=1)
            elif self.texts[index]:
                yield _decode_entities(self.texts[index])

    def region(self, region: Region, drop: Collection[str]) -> str | None:
        tag = region.tag.lower()
        for index, name in enumerate(self.names):
            if name == tag and region.id in (
                None,
                _get_attribute(self.markup[index], "id"),
            ):
                return " ".join(self.text_nodes(index, drop))
        return None


def extract_html(
    html: Column | str,
    regions: Mapping[str, Region],
    meta: Mapping[str, str] | None = None,
    drop: Collection[str] = CODE_ELEMENTS,
) -> Column:
    """Extract a struct with one string field per key of `meta` and `regions`.

    A `meta` field holds the content of the first meta tag with that name. A `regions` field holds
    the region's text nodes joined by spaces, with entities decoded and with comments and nested
    `drop` elements removed. An unclosed element extends to the end of the page. Missing tags and
    regions yield null fields, and a null page yields a null struct.
    """
    meta = dict(meta or {})
    excluded_tags = frozenset(tag.lower() for tag in drop) - _VOID_ELEMENTS

    def extract_fields(text: str) -> tuple:
        page = _TokenizedPage(text) if regions else None
        texts = (page.region(region, excluded_tags) for region in regions.values())
        return (*_extract_meta_contents(text, meta.values()), *texts)

    return parse_documents(
        html, extract_fields, ", ".join(f"`{key}` string" for key in (*meta, *regions))
    )
