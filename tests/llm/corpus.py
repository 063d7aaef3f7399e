"""Builders for small synthetic corpora and shared brute-force reference implementations."""

import itertools
import random
import re
import string
from collections import Counter, defaultdict
from importlib import resources

import duckdb

from tests.support import assert_same_rows, collect_dicts, table

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally or that need special quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "host",
    "text_hash",
    "signals",
    "scan",
    "shingles",
    "lane",
    "order",
    "first",
    "copies",
    "copy",
    "item",
    "hash",
    "_salt",
    "_key",
    "_slice",
    "a.b",
    "a b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate synthetic text that is unlikely to repeat a word trigram."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def replace_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{rng.randrange(50)}"
    return " ".join(tokens)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return table(spark, SCHEMA, [(*row, "web")[:3] for row in rows])


def with_colliding_columns(df):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS),
        "map(1, 2) AS pairs",
    )


def assert_colliding_columns_preserved(df):
    rows = df.toArrow().to_pylist()
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert len(df.columns) == len({name.lower() for name in df.columns})


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def build_shingles(tokens, shingle_size):
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def shingles(text, shingle_size):
    return build_shingles(words((text or "").translate(_ASCII_LOWER)), shingle_size)


def find_similar_pairs(sets, threshold_pct):
    """Return the Jaccard similarity of each index pair that meets the percentage threshold."""
    postings = defaultdict(list)
    for index, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            postings[shingle].append(index)
    overlaps = Counter(
        pair for ids in postings.values() for pair in itertools.combinations(ids, 2)
    )
    unions = {
        (a, b): len(sets[a]) + len(sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlap / unions[pair]
        for pair, overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * unions[pair]
    }


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def build_span_summary_row(doc_id, spans, kinds):
    """Build a row of document ID, counts per kind and serialized (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in kinds),
        serialized,
    )


def assert_matches_sql(spark, query, data_dir, *table_names):
    """Assert that a query's output matches the SQL file of the same name run in DuckDB."""
    sql = (
        resources.files("shelfwork.llm")
        .joinpath(f"{query.__name__}.sql")
        .read_text("utf-8")
    )
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(collect_dicts(query(spark, str(data_dir))), expected)
    return expected
