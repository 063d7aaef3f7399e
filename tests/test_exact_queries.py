"""Check every query with an exact result against its SQL or brute-force reference."""

import json
from pathlib import Path

import duckdb
import pytest

from shelfwork import plans, streaming
from shelfwork.queries import all_queries
from shelfwork.sources.tables import SCHEMAS, table_path
from tests.expected import catalog, guides, harvest, search
from tests.support import assert_same_rows, values

SQL_FILES = {
    path.stem: path
    for package in (plans, streaming)
    for path in Path(package.__file__).parent.rglob("*.sql")
}
REFERENCE_QUERIES = {
    name: getattr(module, name)
    for module in (harvest, guides, catalog, search)
    for name in all_queries()
    if hasattr(module, name)
}
# These queries return JSON in their second column. Formatting may vary, so compare parsed values.
JSON_QUERIES = ("marc_to_json", "index_ready_json")


def parametrize_queries(names):
    cases = [
        pytest.param(name, marks=pytest.mark.queries(name)) for name in sorted(names)
    ]
    return pytest.mark.parametrize("name", cases)


@parametrize_queries(SQL_FILES)
def test_matches_sql(tables, results, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(tables.path, table)).create_view(table)
        expected = conn.sql(
            SQL_FILES[name].read_text(encoding="utf-8")
        ).to_arrow_table()
    assert all(list(row) == expected.column_names for row in results[name])
    assert_same_rows(results[name], expected.to_pylist())


@parametrize_queries(REFERENCE_QUERIES)
def test_matches_brute_force(tables, results, name):
    rows = values(results[name])
    if name in JSON_QUERIES:
        assert not any("\n" in text or "\r" in text for _, text, *_ in rows)
        rows = [(key, json.loads(text), *rest) for key, text, *rest in rows]
    assert_same_rows(rows, REFERENCE_QUERIES[name](tables))
