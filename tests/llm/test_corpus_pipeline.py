"""Tests for the five corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import inject_failure, collect_tuples, write_table

BENCHMARK_ITEM = generate_text("item", 30)
PARAMETRIZE_STAGES = pytest.mark.parametrize(
    "stage", dict(STAGES).values(), ids=dict(STAGES)
)


@pytest.fixture
def folder(spark, tmp_path):
    write_table(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    clean = {n: generate_text(n, 200) for n in range(60)}
    low_quality = {100: None, 101: generate_text(101, 10), 102: "buy it now " * 50}
    duplicates = {
        200: clean[1],
        201: replace_words(clean[2], 1, 2),
        202: clean[3].upper(),
    }
    leaks = {300: f"{generate_text(300, 5000)} {BENCHMARK_ITEM}"}
    texts = clean | low_quality | duplicates | leaks
    rows = [
        (n, text, "en", f"source {n % 3}", len(text or "")) for n, text in texts.items()
    ]
    write_table(folder / "documents.parquet", "documents", rows)

    result = run(spark, str(folder), str(folder / "out"))
    stage_dfs = [spark.read.parquet(str(folder / "out" / name)) for name, _ in STAGES]
    ids = [
        Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))
        for df in stage_dfs
    ]
    assert ids[:3] == [
        Counter(set(expected))
        for expected in (clean | duplicates | leaks, clean | leaks, clean)
    ]
    assert ids[3] == ids[4] and set(ids[3]) < set(clean) and max(ids[3].values()) == 2
    source_counts = dict(collect_tuples(result.groupBy("source").count()))
    assert source_counts == {"source 0": 40, "source 1": 17, "source 2": 33}

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert [df.columns for df in stage_dfs] == [
        *[columns] * 4,
        [*columns, "shard", "slot"],
    ]
    assert result.select("shard", "slot").distinct().count() == 90


@PARAMETRIZE_STAGES
def test_stages_handle_edge_case_rows(spark, folder, stage):
    rows = [
        (1, generate_text(1, 60), None),
        (None, generate_text(2, 60), "a"),
        (3, None, "a"),
        (4, "", None),
    ] * 2
    docs = with_colliding_columns(
        documents(spark, [*rows, (5, generate_text(5, 100_000), "a")])
    )
    result = stage(spark, docs, str(folder))
    assert result.columns[: len(docs.columns)] == docs.columns
    assert {(1,), (None,), (5,)} <= set(collect_tuples(result.select("doc_id")))
    assert_colliding_columns_preserved(result)


def test_empty_corpus_produces_empty_output(spark, folder):
    write_table(folder / "documents.parquet", "documents", [])
    assert run(spark, str(folder)).isEmpty()


def test_resume_skips_completed_stages(spark, folder, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return inject_failure(docs)

    rows = [(n, generate_text(n, 40 * n), "en", "web", 0) for n in range(4)]
    write_table(folder / "documents.parquet", "documents", rows)
    input_dir = str(folder)
    output_dir = str(folder / "out")
    first, last = STAGES[0], STAGES[-1]
    monkeypatch.setattr("corpus_pipeline.STAGES", [first, (last[0], failing_stage)])
    with pytest.raises(Exception, match="made-up failure"):
        run(spark, input_dir, output_dir)

    monkeypatch.setattr("corpus_pipeline.STAGES", [(first[0], failing_stage), last])
    with pytest.raises(FileExistsError, match="resume"):
        run(spark, input_dir, output_dir)
    with pytest.raises(FileExistsError, match="another job"):
        run(spark, f"{input_dir}/other", output_dir, resume=True)
    assert sorted(
        collect_tuples(run(spark, input_dir, output_dir, resume=True).select("doc_id"))
    ) == [(2,), (3,)]
