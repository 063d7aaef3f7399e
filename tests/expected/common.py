"""Text and XML helpers shared by the brute-force reference implementations."""

import re
import string
from collections import Counter, defaultdict
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

WHITE_SPACE = string.whitespace
NO_PUNCTUATION = str.maketrans("", "", string.punctuation)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def latest(rows, group_key, sort_key):
    return [max(group, key=sort_key) for group in group_rows(rows, group_key).values()]


def rank_by_frequency(counts, limit):
    """Return (rank, value, count) for the `limit` most frequent values, breaking ties by value."""
    top_items = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit]
    return [(rank, value, count) for rank, (value, count) in enumerate(top_items, 1)]


def squeezed(text):
    return re.sub(f"[{WHITE_SPACE}]+", " ", text).strip(" ")


def clean_subjects(subjects):
    cleaned = (
        squeezed(s.lower().translate(NO_PUNCTUATION)) for s in subjects or () if s
    )
    return list(dict.fromkeys(subject for subject in cleaned if subject))


def stop_words(tables, list_name):
    list_names = ("english", list_name)
    return {
        row["term"] for row in tables["stop_terms"] if row["list_name"] in list_names
    }


def tokenize(stop_terms, *text_lists):
    texts = (text for texts in text_lists for text in texts or () if text)
    return [
        w
        for text in texts
        for w in re.findall("[a-z0-9_]+", text.lower())
        if w not in stop_terms
    ]


def vocabulary(token_lists):
    counts = Counter(token for tokens in token_lists for token in tokens)
    return {term: rank - 1 for rank, term, _ in rank_by_frequency(counts, 1000)}


def parse_xml_root(text, namespaces=True):
    if text is None:
        return None
    try:
        return expatbuilder.parseString(text, namespaces=namespaces).documentElement
    except ExpatError:
        return None


def local_name(node):
    return node.tagName.split(":")[-1]


def children(node, name=None):
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [child for child in elements if name is None or local_name(child) == name]


def first_child(node, name):
    return next(iter(children(node, name)), None) if node else None


def attribute(node, name):
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def leading_text(node):
    text = ""
    for child in node.childNodes if node else ():
        if child.nodeType == child.ELEMENT_NODE:
            break
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            text += child.data
    return text
