"""End-to-end tests that run the jobs through the CLI against files on disk."""

import logging

import pytest

from shelfwork import cli
from shelfwork.cli import main
from shelfwork.sinks.bulk import BulkFolder
from shelfwork.sinks.stages import read_quarantine, read_stage
from shelfwork.sources.http import Response
from shelfwork.streaming.catalog import CatalogLoader
from shelfwork.streaming.harvest import HarvestIndexer
from tests import odd_tables
from tests.expected import catalog, harvest
from tests.samples import oai_page, dc_record_with_title
from tests.support import assert_same_rows, collect_tuples, write_table
from tests.transports import RecordingTransport, all_accepted

SMALL_MODEL_ARGS = "--topics 4 --iterations 2"


@pytest.fixture
def run(spark, tmp_path, odd):
    """Return a CLI runner that expands `~` to `tmp_path` and `@` to the edge-case tables path."""
    (tmp_path / "delivery/held").mkdir(parents=True)
    for path, _, _, content in odd_tables.marc_files():
        (tmp_path / "delivery" / path).write_bytes(content or b"")
    lines = (text or "" for _, text in odd_tables.manifest_lines())
    (tmp_path / "manifest.json").write_text("\n".join(lines))
    return lambda command: main(
        command.replace("@", odd.path).replace("~", str(tmp_path)).split()
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_stage(spark, str(tmp_path / name))


@pytest.fixture
def network(tmp_path, monkeypatch):
    """Stub HTTP with a fake OAI-PMH provider and a search cluster that accepts all bulk actions."""

    def handle_request(request, _):
        if request.url.endswith("/_bulk"):
            return all_accepted(request)
        if "verb=ListRecords" in request.url:
            return Response(
                200,
                oai_page(
                    dc_record_with_title("a", "A"), dc_record_with_title("b", "B")
                ),
            )
        sets_xml = (
            "<set><setSpec>songs</setSpec></set><resumptionToken>more</resumptionToken>"
        )
        if request.url.endswith("?verb=ListSets&resumptionToken=more"):
            sets_xml = (
                "<set><setSpec>maps</setSpec><setName>Maps &amp; plans</setName></set>"
            )
        return Response(200, f"<OAI-PMH><ListSets>{sets_xml}</ListSets></OAI-PMH>")

    transport = RecordingTransport(tmp_path / "requests", handle_request)
    monkeypatch.setattr(cli, "HttpTransport", lambda *_: transport)
    return transport


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_harvest_stage_and_index(spark, tmp_path, odd, run, stored):
    command = "harvest --responses @/oai_responses.parquet --elements date.created --output ~/out"
    run(command)
    expected_count = len(list(harvest.harvest_to_stage(odd)))
    assert stored("out/records").count() == expected_count
    assert (tmp_path / "out/records/part=000000001/set=007").is_dir()
    with pytest.raises(SystemExit, match="exists"):
        run(command)

    for _ in range(2):
        run("index --input ~/out/records --bulk ~/bulk")
    documents = BulkFolder(spark, str(tmp_path / "bulk")).documents(
        "`date.created` string"
    )
    assert (
        documents.count() == 2 * expected_count
        and documents.toDF("made").dropna().count() == 2
    )


def test_batch_merge_and_stream_agree_on_harvest_envelopes(
    spark, tmp_path, run, stored
):
    run(
        "harvest-envelopes --responses @/oai_responses.parquet --sets 007 --output ~/out"
    )
    run(
        "merge-harvest --input ~/out/envelopes --store ~/store --batch monday --export ~/current"
    )
    run("follow-harvest --input ~/out/envelopes --output ~/followed")
    current_df = stored("current")
    indexed_df = HarvestIndexer(spark, str(tmp_path / "followed/index")).read().dropna()
    assert_same_rows(current_df.select("id"), [("a",), ("r",), (" oai:1 ",)])
    assert_same_rows(
        current_df.select("id", "envelope_id"),
        indexed_df.select("doc_id", "envelope_id"),
    )


def test_set_names_are_fetched_from_provider(run, stored, network):
    run("harvest-sets --endpoint http://oai.invalid --output ~/list")
    sets_df = stored("list/sets").select("set_id", "name")
    assert_same_rows(sets_df, [("songs", None), ("maps", "Maps & plans")])
    run("harvest-envelopes --endpoint http://oai.invalid --sets maps --output ~/out")
    envelope_sets_df = stored("out/envelopes").select("oai_set.*").dropna()
    assert collect_tuples(envelope_sets_df) == [("maps", "Maps & plans")]


@pytest.mark.parametrize(
    ("command", "bulk", "receipts"),
    [
        ("harvest-to-index --endpoint http://oai.invalid --output", "bulk", "receipts"),
        (f"catalog --input ~/delivery {SMALL_MODEL_ARGS} --output", "bulk", "receipts"),
        ("index --input @/stop_terms.parquet --bulk", "", "delivery/receipts"),
        (
            "follow-harvest --input ~/oai_envelopes --output",
            "index/bulk",
            "index/receipts",
        ),
        (
            "follow-catalog --input ~/stored_bibs --model @/saved_model.parquet --output",
            "index/bulk",
            "index/receipts",
        ),
    ],
    ids=lambda value: value.partition(" ")[0],
)
def test_jobs_send_all_bulk_actions_to_index(
    spark, tmp_path, run, network, command, bulk, receipts
):
    for name in ("oai_envelopes", "stored_bibs"):
        write_table(
            tmp_path / name / "rows.parquet", name, odd_tables.ROW_BUILDERS[name]()
        )
    run(f"{command} ~/out --nodes http://search.invalid --without-types")
    actions_df = BulkFolder(spark, str(tmp_path / "out" / bulk)).actions()
    receipts_df = read_stage(spark, str(tmp_path / "out" / receipts))
    assert_same_rows(
        receipts_df.select("action", "doc_id"), actions_df.select("action", "doc_id")
    )
    payload = "".join(request.body or "" for request in network.requests())
    assert (
        payload.count('"_index"') == actions_df.count() > 0 and '"_type"' not in payload
    )


def test_extra_manifest_keys_become_columns(run, stored):
    source_args = "--manifest ~/manifest.json --responses @/web_responses.parquet"
    run(f"manifest-text {source_args} --output ~/out")
    for name in ("pages", "text"):
        assert collect_tuples(stored(f"out/{name}").select("more").dropna()) == [
            ("[{}]",)
        ]
    run(f"guides {source_args} --extra-columns {SMALL_MODEL_ARGS} --output ~/whole")
    assert stored("whole/mixtures").isEmpty()


def test_individual_guide_steps_match_full_pipeline(run, stored, caplog):
    source_args = "--manifest ~/manifest.json --responses @/web_responses.parquet"
    run(f"fetch-guides {source_args} --output ~/fetched")
    with caplog.at_level(logging.INFO):
        run("guide-text --input ~/fetched/pages --output ~/text")
        run(
            f"guide-topics --input ~/text {SMALL_MODEL_ARGS} --stop-words Mill --output ~/steps"
        )
    assert "wrote 12 rows" in caplog.text and "topic 3: " in caplog.text
    run(f"guides {source_args} {SMALL_MODEL_ARGS} --stop-words Mill --output ~/whole")
    assert stored("whole/mixtures").count() == 3
    assert ("mill",) not in collect_tuples(stored("whole/model").select("term"))
    for name in ("topics", "mixtures"):
        assert_same_rows(stored(f"steps/{name}"), stored(f"whole/{name}"))


def test_catalog_job_resumes_from_incomplete_stage(spark, tmp_path, odd, run):
    run("load-marc --input ~/delivery --output ~/bibs")
    run(f"catalog-topics --input ~/bibs {SMALL_MODEL_ARGS} --output ~/steps")
    quarantined_df = read_quarantine(spark, str(tmp_path / "bibs"))
    assert collect_tuples(quarantined_df.select("file_path")) == [("broken.xml",)] * 3

    command = f"catalog --input ~/delivery {SMALL_MODEL_ARGS} --output ~/whole"
    run(command)
    completed_mtimes = get_parquet_mtimes(tmp_path / "whole/bibs") | get_parquet_mtimes(
        tmp_path / "whole/tokens"
    )
    for stage in ("model", "topics", "bulk/sending-000000001"):
        (tmp_path / "whole" / stage / "_SUCCESS").unlink()
    run(f"{command} --resume")
    run(f"{command} --resume")
    with pytest.raises(SystemExit, match="another job"):
        run(f"{command} --resume --seed 1")

    assert completed_mtimes.items() <= get_parquet_mtimes(tmp_path / "whole").items()
    actions_df = BulkFolder(spark, str(tmp_path / "whole/bulk")).actions()
    assert actions_df.count() == len(list(catalog.catalog_load(odd)))
    assert_same_rows(
        actions_df, BulkFolder(spark, str(tmp_path / "steps/bulk")).actions()
    )


def test_marc_files_are_loaded_incrementally(spark, tmp_path, odd, run):
    run("follow-deliveries --input ~/delivery --output ~/out")
    (tmp_path / "delivery/copy.xml").write_bytes(
        (tmp_path / "delivery/lone.xml").read_bytes()
    )
    run("follow-deliveries --input ~/delivery --output ~/out")
    assert_same_rows(
        CatalogLoader(spark, str(tmp_path / "out")).read().select("file_path", "id"),
        [("copy.xml", "1"), *(row[:2] for row in catalog.catalog_load(odd))],
    )


def test_refreshed_model_tags_streaming_records(spark, tmp_path, run, stored):
    source_args = "--input @/stored_bibs.parquet --stop-terms @/stop_terms.parquet"
    run(
        f"refresh-model {source_args} --model @/saved_model.parquet --output ~/refreshed"
    )
    assert stored("refreshed/drift").count() == 100
    run("query stage_preview --tables @ --output ~/arrivals")
    run("follow-catalog --input ~/arrivals --model ~/refreshed/model --output ~/out")
    assert BulkFolder(spark, str(tmp_path / "out/index/bulk")).actions().count() == 10


def test_query_and_show(run, capsys):
    run("query oai_set_directory --tables @ --output ~/sets")
    run("show --input ~/sets")
    assert "New name" in capsys.readouterr().out
