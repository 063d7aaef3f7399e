"""Merge and streaming tests: results must be the same regardless of order, replays or restarts."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwork.operators.topic_model import TopicModel
from shelfwork.plans.catalog.versions import CatalogStore
from shelfwork.plans.guides.history import PageHistory
from shelfwork.plans.harvest.versions import RecordStore
from shelfwork.plans.search.discovery import index_unified, build_unified_documents
from shelfwork.plans.search.indexing import index_bibs, index_stored_json
from shelfwork.sinks.bulk import BulkFolder
from shelfwork.sinks.delivery import SearchCluster
from shelfwork.sinks.stages import read_quarantine
from shelfwork.sources.http import Response
from shelfwork.sources.tables import read_table
from shelfwork.streaming.catalog import (
    CatalogLoader,
    IncrementalVocabulary,
    TopicTagger,
)
from shelfwork.streaming.guides import CurrentTexts
from shelfwork.streaming.harvest import (
    HarvestIndexer,
    HarvestProgress,
    stream_harvest_delivery,
)
from shelfwork.streaming.running import stream_table, await_streams
from tests.expected import catalog, guides, harvest
from tests.odd_tables import ROW_BUILDERS
from tests.samples import at, dc_record, envelope, marc_record, dc_record_with_title
from tests.support import (
    assert_same_rows,
    inject_failure,
    table,
    collect_tuples,
    write_table,
)
from tests.transports import RecordingTransport, all_accepted


@pytest.mark.parametrize(
    ("store_type", "source", "expected"),
    [
        (RecordStore, "oai_envelopes", harvest.dc_incremental_merge),
        (CatalogStore, "marc_records", catalog.catalog_upsert),
        (PageHistory, "guide_pages", guides.guide_recrawl_merge),
    ],
)
def test_merges_are_order_independent_idempotent_and_atomic(
    spark, tmp_path, odd, store_type, source, expected
):
    store = store_type(spark, str(tmp_path))
    rows = ROW_BUILDERS[source]()
    store.merge(table(spark, source, rows[1::2]), "second")
    rows_before_failure = collect_tuples(store.read())
    with pytest.raises(Exception, match="made-up failure"):
        store.merge(inject_failure(table(spark, source, rows)), "first")
    assert_same_rows(store.read(), rows_before_failure)

    store.merge(table(spark, source, rows[::2]), "first")
    store.merge(table(spark, source, rows[::3]), "sent again")
    merged_df = store.read()
    if store_type is RecordStore:
        assert merged_df.columns[4:] == harvest.DC_ELEMENTS
        merged_df = merged_df.select(
            *merged_df.columns[:4], "title", "creator", "subject", "date"
        )
    assert_same_rows(merged_df, expected(odd))


@pytest.mark.parametrize(
    ("store_type", "source", "reasons"),
    [
        (RecordStore, "oai_envelopes", {"no_id": 1, "missing": 2, "malformed": 3}),
        (CatalogStore, "marc_records", {"no_id": 2, "no_library": 1, "unreadable": 4}),
    ],
)
def test_merges_quarantine_with_reasons(spark, tmp_path, store_type, source, reasons):
    store = store_type(spark, str(tmp_path))
    store.merge(table(spark, source, ROW_BUILDERS[source]()), 1)
    quarantined_df = read_quarantine(spark, store.table.batch_path(1))
    assert dict(collect_tuples(quarantined_df.groupBy("reason").count())) == reasons


@pytest.mark.parametrize(
    ("index", "source", "reasons"),
    [
        (index_bibs, "stored_bibs", {"no_id": 2}),
        (index_stored_json, "marc_json", {"no_id": 2, "unreadable": 10}),
    ],
)
def test_indexing_quarantines_with_reasons(spark, tmp_path, index, source, reasons):
    bulk = BulkFolder(spark, str(tmp_path), "books")
    batch_number = index(table(spark, source, ROW_BUILDERS[source]()), bulk)
    quarantined_df = read_quarantine(spark, bulk.rejects_path(batch_number))
    assert dict(collect_tuples(quarantined_df.groupBy("reason").count())) == reasons


def test_unified_ids_are_stable_and_deletes_propagate(spark, tmp_path):
    exports = [(1, "a:b", at(1), marc_record("c")), (2, "a", at(1), marc_record("b:c"))]
    envelopes = [
        envelope(1, "7", dc_record_with_title("7", "Old")),
        envelope(2, "8", dc_record_with_title("8", "Goes")),
    ]
    updates = [
        envelope(3, "7", dc_record_with_title("7", "New")),
        envelope(4, "8", dc_record(deleted=True)),
    ]
    bulk = BulkFolder(spark, str(tmp_path), "all")
    for envelope_rows in (envelopes, envelopes + updates):
        sources = {
            "marc_records": exports,
            "oai_envelopes": envelope_rows,
            "guide_pages": [],
        }
        input_dfs = (table(spark, name, rows) for name, rows in sources.items())
        index_unified(build_unified_documents(*input_dfs), bulk)
    assert dict(collect_tuples(bulk.last_actions().select("doc_id", "action"))) == {
        "catalog:a%3Ab:c": "index",
        "catalog:a:b%3Ac": "index",
        "harvest:7": "index",
        "harvest:8": "delete",
    }


def tagger(spark, output):
    model = TopicModel.from_table(
        table(spark, "saved_model", ROW_BUILDERS["saved_model"]())
    )
    return TopicTagger(spark, output, model, {"the"})


@pytest.mark.parametrize(
    ("make_job", "source"),
    [
        (HarvestIndexer, "oai_envelopes"),
        (HarvestProgress, "oai_envelopes"),
        (CurrentTexts, "guide_pages"),
        (CatalogLoader, "marc_files"),
        (
            lambda spark, output: IncrementalVocabulary(spark, output, {"the"}),
            "stored_bibs",
        ),
        (tagger, "stored_bibs"),
    ],
)
def test_streams_restart_without_data_loss_or_duplicates(
    spark, tmp_path, make_job, source
):
    def run_job(output):
        job = make_job(spark, str(tmp_path / output))
        await_streams(job.start(stream_table(spark, str(tmp_path / "in"), source)))
        return job

    rows = ROW_BUILDERS[source]()
    write_table(tmp_path / "in/first.parquet", source, rows[1::2])
    run_job("restarted")
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in (tmp_path / "restarted/progress/commits").iterdir():
        commit_file.unlink()
    write_table(tmp_path / "in/second.parquet", source, rows[::2])

    restarted = run_job("restarted")
    baseline = run_job("unbroken")
    assert not baseline.read().isEmpty()
    assert_same_rows(restarted.read(), baseline.read())
    if make_job is tagger:
        assert_same_rows(
            *(job.bulk.actions().drop("sending") for job in (restarted, baseline))
        )
        assert not any(
            "mixture" in row[-1] for row in collect_tuples(restarted.bulk.actions())
        )


def test_only_newer_versions_are_sent(spark, tmp_path, monkeypatch):
    indexer = HarvestIndexer(spark, str(tmp_path / "out"))

    def ingest_batch(name, *rows):
        write_table(tmp_path / f"in/{name}.parquet", "oai_envelopes", rows)
        await_streams(
            indexer.start(stream_table(spark, str(tmp_path / "in"), "oai_envelopes"))
        )

    initial_rows = envelope(
        1, "a", dc_record_with_title("a", "A", "2024-02-01")
    ), envelope(2, "b", dc_record_with_title("b", "B"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        # Simulate a crash between writing a bulk batch and persisting its versions.
        patch.setattr(indexer.versions, "merge", None)
        ingest_batch("first", *initial_rows)
    stale_update = envelope(3, "a", dc_record_with_title("a", "Older"))
    deletion = envelope(4, "b", dc_record("b", "2024-03-01", deleted=True))
    ingest_batch("second", *initial_rows, stale_update, deletion, envelope(5, "c", "<"))

    assert_same_rows(
        indexer.bulk.actions().select("sending", "action", "doc_id"),
        [(1, "index", "a"), (1, "index", "b"), (2, "delete", "b")],
    )
    quarantined_df = read_quarantine(spark, indexer.bulk.rejects_path(2))
    assert collect_tuples(quarantined_df.select("id", "reason", "raw")) == [
        ("c", "malformed", "<")
    ]


def test_stream_posts_each_action_once_across_restarts(spark, tmp_path):
    def ingest_batch(name, responder, *rows):
        write_table(tmp_path / f"in/{name}.parquet", "oai_envelopes", rows)
        cluster = SearchCluster(
            ("http://search.invalid",), RecordingTransport(tmp_path / name, responder)
        )
        indexer = HarvestIndexer(spark, str(tmp_path / "out"), cluster=cluster)
        await_streams(
            indexer.start(stream_table(spark, str(tmp_path / "in"), "oai_envelopes"))
        )
        return indexer, "".join(
            request.body for request in cluster.transport.requests()
        )

    initial_row = envelope(1, "a", dc_record_with_title("a", "A", "2024-02-01"))
    with pytest.raises(StreamingQueryException, match="status 401"):
        ingest_batch("refused", lambda *_: Response(401), initial_row)
    _, request_bodies = ingest_batch(
        "resumed", all_accepted, envelope(2, "b", dc_record_with_title("b", "B"))
    )
    assert re.findall(r'"_id":"(\w)"', request_bodies) == ["a", "b"]

    # Simulate a crash after delivery receipts are stored but before Spark commits the batch.
    for commit_file in (tmp_path / "out/progress/commits").glob("*1*"):
        commit_file.unlink()
    stale_update = envelope(3, "a", dc_record_with_title("a", "Older"))
    deletion = envelope(4, "b", dc_record("b", "2024-03-01", deleted=True))
    indexer, request_bodies = ingest_batch(
        "replayed", all_accepted, initial_row, stale_update, deletion
    )
    assert re.findall(r'"_id":"(\w)"', request_bodies) == ["b"]
    assert_same_rows(
        indexer.last_receipts().drop("status", "attempts", "error"),
        [("a", "index", 1, "delivered"), ("b", "delete", 4, "delivered")],
    )


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` each time a row is read."""
    increment_udf = F.udf(lambda: accumulator.add(1), "boolean").asNondeterministic()
    return df.filter(increment_udf().isNull())


def test_recorded_responses_are_read_once_across_batches(spark, tmp_path, monkeypatch):
    batches = [
        [(1, "a"), (2, "b"), (2, "b")],
        [(3, "c"), (4, None)],
        [(5, "a"), (6, "d")],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            envelope(envelope_id, doc_id, dc_record_with_title(doc_id or "", "Title"))
            for envelope_id, doc_id in batch
        ]
        write_table(
            tmp_path / f"oai_envelopes.parquet/{batch_id}.parquet",
            "oai_envelopes",
            rows,
        )
    # Synthetic responses cover duplicates, a seventh attempt, a null status and a null envelope ID.
    responses = [(1, 201), (5, None), (5, 400), *6 * [(2, 429)], (2, 201), (None, 201)]
    responses += [*5 * [(3, 503)], (3, 200)]
    rows = [
        (n, None, envelope_id, at(1), 200, status, f"e{n}")
        for n, (envelope_id, status) in enumerate(responses)
    ]
    write_table(tmp_path / "index_replies.parquet", "index_replies", 2 * rows)

    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "shelfwork.streaming.harvest.read_table",
        lambda *args: with_read_counter(read_table(*args), rows_read),
    )
    assert_same_rows(
        stream_harvest_delivery(spark, str(tmp_path)),
        [
            ("a", "index", 5, "rejected", 400, 2, "e2"),
            ("b", "index", 2, "failed", 429, 6, "e8"),
            ("c", "index", 3, "delivered", 200, 6, None),
            ("d", "index", 6, "failed", None, 0, None),
        ],
    )
    assert rows_read.value == 2 * len(rows)


def test_large_batch_reads_stored_versions_once(
    spark, as_if_large, tmp_path, monkeypatch
):
    indexer = HarvestIndexer(spark, str(tmp_path / "out"))

    def ingest_batch(name, *versions):
        rows = [
            envelope(n, doc_id, dc_record_with_title("x", "Title", datestamp))
            for n, doc_id, datestamp in versions
        ]
        write_table(tmp_path / f"in/{name}.parquet", "oai_envelopes", rows)
        await_streams(
            indexer.start(stream_table(spark, str(tmp_path / "in"), "oai_envelopes"))
        )

    initial_versions = (1, "a", "2024-02-01"), (2, "b", ""), (3, "", "")
    ingest_batch("first", *initial_versions)
    rows_read = spark.sparkContext.accumulator(0)
    versions_df = indexer.versions.read()
    with monkeypatch.context() as patch:
        patch.setattr(
            indexer.versions, "read", lambda: with_read_counter(versions_df, rows_read)
        )
        ingest_batch(
            "second",
            *initial_versions,
            (4, "a", ""),
            (5, None, ""),
            *20 * [(6, "b", "")],
            (7, "c", ""),
        )

    assert_same_rows(
        indexer.bulk.actions().select("sending", "doc_id"),
        [(1, "a"), (1, "b"), (1, ""), (2, "b"), (2, "c")],
    )
    assert_same_rows(
        indexer.read().select("doc_id", "envelope_id"),
        [("a", 1), ("b", 6), ("", 3), ("c", 7)],
    )
    assert rows_read.value == len(initial_versions)
