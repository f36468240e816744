"""Tests for bulk file export and index loading. Servers are stubbed and open no connections."""

import json
from dataclasses import dataclass, field
from unittest.mock import patch

import pytest

from corpus_topics.queries.records import index_dry_run, index_export
from corpus_topics.sinks.bulk_files import export_bulk_files, read_bulk_files
from corpus_topics.sinks.search_server import SearchServer, load_index
from tests.support.compare import assert_rows_equal

SCHEMA = (
    "record_id string, document string, title string, keywords string, "
    "topic int, rate double, content string"
)
RECORDS = [
    (
        'file:/a "1"',
        '/a "1"',
        "",
        "税务,𠮷祥",
        7,
        1 / 3,
        '{"index":{}}\n\x00\\\u2028\r{',
    ),
    ("file:/b", "/b", "通知", "", 0, 1e-5, "refuse me"),
]


@dataclass(frozen=True)
class StubSearchServer(SearchServer):
    answers: list = field(default_factory=list)
    requests: list = field(default_factory=list)

    def request(self, method, path, body=""):
        self.requests.append((method, path, body))
        status, payload = self.answers.pop(0)
        return status, json.dumps(payload).encode()


def items(*results):
    return 200, {"items": [{"index": result} for result in results]}


def test_bulk_files_have_two_json_lines_per_record_and_round_trip(spark, tmp_path):
    export_bulk_files(
        spark.createDataFrame(RECORDS, SCHEMA).coalesce(1), str(tmp_path), "letters"
    )
    (path,) = tmp_path.glob("*/bulk/part-*")
    *lines, trailing = path.read_bytes().split(b"\n")
    assert len(lines) == 4 and trailing == b""
    assert json.loads(lines[2]) == {"index": {"_index": "letters", "_id": "file:/b"}}
    assert json.loads(lines[3]) == {
        "document": "/b",
        "title": "通知",
        "keywords": "",
        "topic": "0",
        "rate": "1.0E-5",
        "content": "refuse me",
    }
    assert_rows_equal(read_bulk_files(spark, str(tmp_path)), RECORDS)


def test_export_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "not" / "there")
    for records in (RECORDS, RECORDS[1:]):
        export_bulk_files(spark.createDataFrame(records, SCHEMA), output_dir)
    assert_rows_equal(read_bulk_files(spark, output_dir), RECORDS[1:])


def test_load_index_reports_outcome_per_record(spark):
    class RejectingServer(SearchServer):
        def request(self, method, path, body=""):
            error_result = {
                "status": 400,
                "error": {"type": "mapper_parsing_exception"},
            }
            results = [
                {
                    "index": (
                        error_result
                        if "refuse" in source
                        else {"status": 201, "result": "created"}
                    )
                }
                for source in body.split("\n")[1::2]
            ]
            return 200, json.dumps({"items": results}).encode()

    outcomes_df = load_index(
        spark.createDataFrame(RECORDS, SCHEMA), RejectingServer("search.invalid")
    )
    assert_rows_equal(
        outcomes_df.select("record_id", "outcome"),
        [('file:/a "1"', "created"), ("file:/b", "mapper_parsing_exception")],
    )


def test_dry_run_reports_exact_export_size(spark, odd_archive, tmp_path):
    dry_run_rows = index_dry_run(spark, odd_archive).collect()
    exported_rows = index_export(spark, odd_archive, str(tmp_path)).collect()
    assert sorted(row.record_id for row in dry_run_rows) == sorted(
        row.record_id for row in exported_rows
    )
    assert {row.outcome for row in dry_run_rows} == {"not_sent"}
    bytes_written = sum(path.stat().st_size for path in tmp_path.glob("*/bulk/part-*"))
    assert sum(row.n_bytes for row in dry_run_rows) == bytes_written


def test_send_retries_only_throttled_records():
    responses = [
        (503, {}),
        items({"status": 429}, {"status": 200, "result": "updated"}),
        items({"status": 201, "result": "created"}),
    ]
    server = StubSearchServer("search.invalid", first_wait_seconds=0, answers=responses)
    assert server.send(["a", "b"]) == ["created", "updated"]
    assert [body for _, _, body in server.requests] == ["a\nb\n", "a\nb\n", "a\n"]


@pytest.mark.parametrize(
    "answers", [[(429, {})] * 5, [(401, {})]], ids=["busy", "refused"]
)
def test_send_raises_on_exhausted_retries_or_non_retryable_error(answers):
    with pytest.raises(ConnectionError):
        StubSearchServer("search.invalid", first_wait_seconds=0, answers=answers).send(
            ["a"]
        )


def test_ensure_index_creates_index_if_missing():
    exists_response = (400, {"error": {"type": "resource_already_exists_exception"}})
    server = StubSearchServer(
        "search.invalid", answers=[(200, {}), exists_response, (403, {})]
    )
    server.ensure_index("a b")
    server.ensure_index("a b")
    with pytest.raises(ConnectionError):
        server.ensure_index("a b")
    assert server.requests == [("PUT", "/a%20b", "")] * 3


def test_request_sends_utf8_body_to_configured_host_and_port():
    with patch("http.client.HTTPConnection") as mock_connection:
        SearchServer("search.invalid", 9201).request("POST", "/_bulk", "税\n")
    mock_connection.assert_called_once_with("search.invalid", 9201, 120)
    mock_connection.return_value.request.assert_called_once_with(
        "POST", "/_bulk", "税\n".encode(), {"Content-Type": "application/x-ndjson"}
    )
