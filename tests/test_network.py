"""Harvest, fetch and delivery tests. All server responses are stubbed and no ports are opened."""

import io
import json
import os
import re
import socket
import urllib.request
from collections import Counter
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from shelfwork.plans.guides.fetch import stage_pages
from shelfwork.plans.harvest.jobs import read_report, stage_envelopes, stage_harvest
from shelfwork.sinks.bulk import BulkFolder, rows_to_actions
from shelfwork.sinks.delivery import Delivery, SearchCluster
from shelfwork.sinks.stages import JobFolder, read_quarantine, read_stage
from shelfwork.sources.http import HttpTransport, Response, Request, RetryPolicy
from shelfwork.sources.manifest import parse_manifest
from shelfwork.sources.oai import OaiProvider, harvest_oai
from shelfwork.sources.web import LiveWeb
from tests.samples import at, dc_record, oai_error, oai_page, dc_record_with_title
from tests.support import assert_same_rows, table, collect_tuples
from tests.transports import RecordingTransport, all_accepted

ENDPOINT = "http://oai.invalid"
NODES = ("http://one.invalid",)
NO_WAIT_RETRIES = RetryPolicy(attempts=3, wait_seconds=0)


def provider_answer(request, times):
    params = {
        name: value for name, (value,) in parse_qs(urlsplit(request.url).query).items()
    }
    assert params.pop("verb") == "ListRecords"
    if "resumptionToken" in params:
        assert len(params) == 1
        set_id, page = params["resumptionToken"].split("&page=")
    else:
        assert params["metadataPrefix"] == "oai_dc"
        set_id, page = params.get("set", "all"), "1"
    page = int(page)
    if (set_id, page) == ("long", 2) and times < 3:
        if times == 1:
            raise ConnectionError("refused")
        return Response(200, "<html>Busy</html>")
    if (set_id, page) == ("down", 2) and times <= 3:
        return Response(503)
    if set_id == "refused":
        return Response(200, oai_error("badArgument"))
    page_links = {
        "long": {1: 2, 2: 3, 3: 4, 4: 5},
        "loop": {1: 2, 2: 3, 3: 4, 4: 2},
        "down": {1: 2},
    }
    next_page = page_links.get(set_id, {}).get(page)
    token = next_page and f"{set_id}&amp;page={next_page}"
    return Response(
        200, oai_page(dc_record_with_title(f"{set_id}:{page}", "Title"), token=token)
    )


def test_live_harvest_paginates_retries_and_resumes(spark, tmp_path):
    transport = RecordingTransport(tmp_path / "requests", provider_answer)
    set_ids = ["long", "loop", "down", "refused", None]
    provider = OaiProvider(
        ENDPOINT, set_ids, "oai_dc", transport, NO_WAIT_RETRIES, pages_per_pass=2
    )

    def run_harvest(resume):
        job = JobFolder(spark, str(tmp_path / "job"), resume)
        records = collect_tuples(
            stage_harvest(provider, job).select("set_id", "page_no")
        )
        report_df = read_report(job).select("set_id", "state", "error_code")
        return (
            Counter(set_id for set_id, _ in set(records)),
            len(records),
            collect_tuples(report_df),
        )

    page_counts, record_count, report = run_harvest(resume=False)
    assert (
        page_counts == {"long": 5, "loop": 4, "down": 1, None: 1}
        and record_count == page_counts.total()
    )
    assert ("down", "stopped", None) in report and (
        "refused",
        "error",
        "badArgument",
    ) in report
    assert ("loop", "loop", None) in report and ("long", "complete", None) in report

    initial_request_count = len(transport.requests())
    page_counts, record_count, report = run_harvest(resume=True)
    assert (
        page_counts == {"long": 5, "loop": 4, "down": 2, None: 1}
        and record_count == page_counts.total()
    )
    assert ("down", "complete", None) in report
    assert len(transport.requests()) == initial_request_count + 1


def test_harvest_follows_redirects_and_does_not_retry_permanent_errors(spark, tmp_path):
    def respond_with_redirects(request, times):
        if "set=circle" in request.url:
            return Response(302, location=request.url)
        if request.url.startswith(ENDPOINT):
            return Response(
                301, location=request.url.replace(ENDPOINT, "https://new.invalid")
            )
        return (
            Response(404)
            if "set=gone" in request.url
            else provider_answer(request, times)
        )

    transport = RecordingTransport(tmp_path / "requests", respond_with_redirects)
    provider = OaiProvider(
        ENDPOINT, ["a", "gone", "circle"], "oai_dc", transport, NO_WAIT_RETRIES
    )
    responses_df = harvest_oai(spark, provider, str(tmp_path / "log")).select(
        "set_id", "status"
    )
    assert_same_rows(responses_df, [("a", 200), ("gone", 404), ("circle", 302)])


def test_deeply_nested_record_xml_is_preserved(spark, tmp_path):
    nested_record = dc_record(
        "deep", more="<about>" * 5000 + "bottom" + "</about>" * 5000
    )
    responses_df = table(
        spark,
        "oai_responses",
        [(1, 1, ENDPOINT, "a", None, at(0), 200, oai_page(nested_record))],
    )
    envelopes_df = stage_envelopes(
        responses_df, JobFolder(spark, str(tmp_path / "job"))
    )
    ((document,),) = collect_tuples(envelopes_df.select("oai_record.document").dropna())
    assert document.count("about>") == 10_000 and "bottom" in document


def test_harvest_rejects_log_from_different_sets(spark, tmp_path):
    transport = RecordingTransport(tmp_path / "requests", provider_answer)
    log_folder = str(tmp_path / "log")
    harvest_oai(spark, OaiProvider(ENDPOINT, ["a"], transport=transport), log_folder)
    with pytest.raises(ValueError, match="other sets"):
        harvest_oai(
            spark, OaiProvider(ENDPOINT, ["b"], transport=transport), log_folder
        )


def test_live_fetch_resumes_without_fetching_stored_pages(spark, tmp_path):
    def respond(request, times):
        name = request.url.rpartition("/")[2]
        if name == "dead" or (name == "flaky" and times == 1):
            raise TimeoutError("timed out")
        return (
            Response(301, "Moved", "http://b.invalid/")
            if name == "moved"
            else Response(200, name)
        )

    def crash_after_partial_fetch(request, times):
        if (tmp_path / "job/responses/part=000000002/_SUCCESS").exists():
            raise RuntimeError("made-up crash")
        return respond(request, times)

    names = ["dead", "flaky", "moved", "p0", *(f"p{n}" for n in range(20))]
    lines = [
        (n, json.dumps({"url": f"http://a.invalid/{name}"}))
        for n, name in enumerate(names)
    ]
    manifest_df = parse_manifest(
        table(spark, "manifest_lines", [*lines, (98, "{}"), (99, "{cut")])
    )

    def run_fetch(responder):
        settings = LiveWeb(
            RecordingTransport(tmp_path / "requests", responder),
            NO_WAIT_RETRIES,
            urls_per_pass=8,
        )
        return stage_pages(
            manifest_df, settings, JobFolder(spark, str(tmp_path / "job"), resume=True)
        )

    with pytest.raises(PythonException, match="made-up crash"):
        run_fetch(crash_after_partial_fetch)
    stored_urls = {
        row.url for row in spark.read.parquet(str(tmp_path / "job/responses")).collect()
    }
    (tmp_path / "requests").write_text("")
    pages_df = run_fetch(respond)

    requested_urls = {
        request.url
        for request in RecordingTransport(tmp_path / "requests", respond).requests()
    }
    assert stored_urls and requested_urls and not stored_urls & requested_urls
    assert_same_rows(
        pages_df.select("line_id", "attempts", "status", "content", "error"),
        [
            (0, 3, None, None, "TimeoutError: timed out"),
            (1, 2, 200, "flaky", None),
            (2, 1, 301, None, None),
            *((n, 1, 200, name, None) for n, name in enumerate(names) if n > 2),
            (98, 0, None, None, None),
        ],
    )
    quarantined_df = read_quarantine(spark, str(tmp_path / "job/manifest"))
    assert collect_tuples(quarantined_df.select("line_id", "raw")) == [(99, "{cut")]


def cluster_answer(request, times):
    assert request.url.endswith(".invalid/_bulk") and request.body.endswith("\n")
    lines = [json.loads(line) for line in request.body.splitlines()]
    actions = [
        (action, metadata["_id"]) for line in lines for action, metadata in line.items()
    ]
    if len(actions) > 4:
        if times == 1:
            raise ConnectionError("reset")
        return Response(413)
    statuses = {
        "bad": 400,
        "busy": 429 if len(actions) > 2 else 201,
        "never": 503,
        "gone": 404,
    }
    items = [
        {action: {"_id": doc_id, "status": statuses.get(doc_id, 201)}}
        for action, doc_id in actions
    ]
    return Response(200, json.dumps({"errors": True, "items": items}))


def test_delivery_checks_each_bulk_item_status(spark, tmp_path):
    bulk = BulkFolder(spark, str(tmp_path / "bulk"), "books")
    actions = [
        *((doc_id, "{}") for doc_id in ("a", "bad", "busy", "never", "b")),
        ("gone", None),
    ]
    bulk.send(table(spark, "doc_id string, body string", actions).coalesce(1))
    transport = RecordingTransport(tmp_path / "requests", cluster_answer)
    cluster = SearchCluster(
        ("http://one.invalid/",), transport, RetryPolicy(4, wait_seconds=0)
    )
    delivery = Delivery(bulk, str(tmp_path / "job"))

    delivery.post_all(cluster)
    receipts_path = delivery.receipts_path
    assert_same_rows(
        read_stage(spark, receipts_path).select("doc_id", "attempts"),
        [("a", 2), ("b", 2), ("busy", 3), ("gone", 2)],
    )
    assert_same_rows(
        read_quarantine(spark, receipts_path).select(
            "doc_id", "status", "attempts", "reason", "raw"
        ),
        [
            ("bad", 400, 2, "rejected", '{"index":{"_index":"books","_id":"bad"}}\n{}'),
            (
                "never",
                503,
                4,
                "failed",
                '{"index":{"_index":"books","_id":"never"}}\n{}',
            ),
        ],
    )
    sent_requests = transport.requests()
    delivery.post_all(cluster)
    assert transport.requests() == sent_requests and delivery.receipts().count() == len(
        actions
    )


@pytest.mark.parametrize(
    ("status", "complaint"), [(401, "status 401"), (503, "no usable answer")]
)
def test_cluster_failure_leaves_batch_pending_for_next_run(
    spark, tmp_path, status, complaint
):
    bulk = BulkFolder(spark, str(tmp_path / "bulk"), "books")
    bulk.send(table(spark, "doc_id string, body string", [("a", "{}")]))
    delivery = Delivery(bulk, str(tmp_path / "job"))
    with pytest.raises(PythonException, match=complaint):
        delivery.post_all(
            SearchCluster(NODES, lambda _: Response(status), NO_WAIT_RETRIES)
        )
    assert delivery.receipts().isEmpty()
    delivery.post_all(SearchCluster(NODES, lambda request: cluster_answer(request, 1)))
    assert collect_tuples(delivery.receipts().select("doc_id", "outcome")) == [
        ("a", "delivered")
    ]


def make_non_idempotent_delivery(spark, tmp_path, num_documents):
    """Build a delivery of documents without IDs, so that reposting would create duplicates."""
    bulk = BulkFolder(spark, str(tmp_path / "bulk"), "books/record")
    bulk.send(rows_to_actions(spark.range(0, num_documents, 1, 1)))
    return Delivery(bulk, str(tmp_path / "job"))


def posted_numbers(transport):
    return [
        int(n)
        for request in transport.requests()
        for n in re.findall(r"\d+", request.body)
    ]


def test_resumed_delivery_skips_payloads_with_receipts(spark, tmp_path):
    def fail_mid_batch(request, _):
        return Response(401) if '{"id":2000}' in request.body else all_accepted(request)

    delivery = make_non_idempotent_delivery(spark, tmp_path, 3500)
    failing_transport = RecordingTransport(tmp_path / "first", fail_mid_batch)
    with pytest.raises(PythonException, match="status 401"):
        delivery.post_all(
            SearchCluster(NODES, failing_transport, payloads_per_receipt=2)
        )
    healthy_transport = RecordingTransport(tmp_path / "second", all_accepted)
    delivery.post_all(SearchCluster(NODES, healthy_transport))
    assert sorted(posted_numbers(healthy_transport)) == list(range(2000, 3500))
    assert delivery.receipts().filter("outcome = 'delivered'").count() == 3500


def test_empty_batch_sends_no_requests(spark, tmp_path):
    delivery = make_non_idempotent_delivery(spark, tmp_path, 0)
    delivery.bulk.send(rows_to_actions(spark.range(7, 8)))
    transport = RecordingTransport(tmp_path / "requests", all_accepted)
    delivery.post_all(SearchCluster(NODES, transport))
    assert posted_numbers(transport) == [7] and len(transport.requests()) == 1
    assert collect_tuples(delivery.receipts().select("sending", "outcome")) == [
        (2, "delivered")
    ]


def test_delivery_fails_fast_when_cluster_rejects_all_requests(spark, tmp_path):
    def reject_mapping_types(request, _):
        return (
            Response(400, "unknown _type")
            if '"_type"' in request.body
            else all_accepted(request)
        )

    delivery = make_non_idempotent_delivery(spark, tmp_path, 1000)
    transport = RecordingTransport(tmp_path / "requests", reject_mapping_types)
    with pytest.raises(
        PythonException, match="refuses every bulk request.*unknown _type"
    ):
        delivery.post_all(SearchCluster(NODES, transport))
    assert len(transport.requests()) < 10
    delivery.post_all(SearchCluster(NODES, transport, mapping_types=False))
    assert delivery.receipts().filter("outcome = 'delivered'").count() == 1000


def test_delivery_isolates_poison_records(spark, tmp_path):
    def reject_poison_records(request, _):
        return (
            Response(400)
            if re.search(r'"id":(0|1|77)\}', request.body)
            else all_accepted(request)
        )

    delivery = make_non_idempotent_delivery(spark, tmp_path, 100)
    delivery.post_all(
        SearchCluster(
            NODES, RecordingTransport(tmp_path / "requests", reject_poison_records)
        )
    )
    quarantined_df = read_quarantine(spark, delivery.receipts_path).selectExpr(
        "split(raw, '\n')[1]"
    )
    assert_same_rows(quarantined_df, [(f'{{"id":{number}}}',) for number in (0, 1, 77)])
    assert delivery.receipts().count() == 100


def test_has_index_detects_missing_index():
    def respond(request):
        return Response(
            200 if request.url == "http://one.invalid/books/_settings" else 404
        )

    cluster = SearchCluster(("http://one.invalid",), respond)
    assert cluster.has_index("books") and not cluster.has_index("maps")


def make_stub_transport(
    raw_response: bytes, sent_requests: list, **options
) -> HttpTransport:
    """Build an `HttpTransport` that reads `raw_response` instead of a socket and records requests."""

    class StubHandler(urllib.request.BaseHandler):
        def http_open(self, request):
            sent_requests.append(request)
            response = HTTPResponse(
                SimpleNamespace(makefile=lambda _: io.BytesIO(raw_response))
            )
            response.begin()
            return response

    class StubTransport(HttpTransport):
        def handlers(self):
            return [StubHandler()]

    return StubTransport(**options)


def test_http_reports_redirects_and_decodes_bodies():
    response_head = b"HTTP/1.1 302 Found\r\nLocation: ../b\r\nContent-Type: text/html; charset=latin-1"
    sent_requests = []
    response = make_stub_transport(response_head + b"\r\n\r\n\xe9", sent_requests)(
        Request("http://a.invalid/x/é y?q=%20")
    )
    assert response == Response(302, "é", "http://a.invalid/b")
    assert [request.full_url for request in sent_requests] == [
        "http://a.invalid/x/%C3%A9%20y?q=%20"
    ]


def test_http_posts_bodies_with_headers():
    raw_response = b"HTTP/1.1 503 Busy\r\nRetry-After: 7\r\n\r\n"
    sent_requests = []
    transport = make_stub_transport(
        raw_response, sent_requests, headers={"X-Team": "maps"}
    )
    assert transport(Request("http://a.invalid", "é", "text/plain")) == Response(
        503, "", None, 7
    )
    assert (sent_requests[0].get_method(), sent_requests[0].data) == (
        "POST",
        "é".encode(),
    )
    assert {("X-team", "maps"), ("Content-type", "text/plain")} <= set(
        sent_requests[0].header_items()
    )


def test_http_reuses_connection_until_server_closes_it(monkeypatch):
    connections = []

    def fake_create_connection(address, *_):
        read_fd, write_fd = os.pipe()
        connections.append((address[0], write_fd))
        return SimpleNamespace(
            fileno=lambda: read_fd,
            makefile=lambda _: io.BytesIO(
                b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"
            ),
            **dict.fromkeys(("close", "sendall", "setsockopt"), lambda *_: None),
        )

    monkeypatch.setattr(socket, "create_connection", fake_create_connection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    transport = HttpTransport()
    assert {transport(Request(f"http://{host}.invalid/")).body for host in "aabab"} == {
        "ok"
    }
    os.close(connections[0][1])
    transport(Request("http://a.invalid/"))
    assert [host for host, _ in connections] == ["a.invalid", "b.invalid", "a.invalid"]


def test_http_timeout_applies_to_entire_response():
    with pytest.raises(TimeoutError):
        make_stub_transport(b"HTTP/1.1 200 OK\r\n\r\nslow", [], timeout_seconds=0)(
            Request("http://a.invalid")
        )


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "no scheme", "http://a.invalid:port/", ""]
)
def test_http_rejects_invalid_urls(url):
    transport = HttpTransport()
    with pytest.raises(OSError):
        transport(Request(url))
    assert cloudpickle.loads(cloudpickle.dumps(transport)) == transport
