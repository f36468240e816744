"""Loading records straight into an Elasticsearch or OpenSearch server, from all tasks at once."""

from __future__ import annotations

import http.client
import json
import time
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import map_columns_in_batches, split_batches
from corpus_topics.runtime import materialize
from corpus_topics.sinks.bulk_files import DEFAULT_INDEX, bulk_entry

MAX_REQUEST_BYTES = 5 * 2**20
NOT_SENT = "not_sent"
ACCEPTED_OUTCOMES = ("created", "updated")

# The HTTP statuses with which a busy server asks to try again.
_RETRYABLE_STATUS_CODES = {429, 502, 503, 504}


class RecordsRejectedError(Exception):
    """The server took some records, but not all."""


@dataclass(frozen=True)
class SearchServer:
    """Where a server listens, and how patient to be with it.

    Subclass it and override `request` for TLS or authentication.
    """

    host: str
    port: int = 9200
    timeout_seconds: float = 120
    attempts: int = 5
    first_wait_seconds: float = 1

    def request(self, method: str, path: str, body: str = "") -> tuple[int, bytes]:
        """Send one HTTP request, and return the status and body of the answer."""
        connection = http.client.HTTPConnection(
            self.host, self.port, self.timeout_seconds
        )
        with closing(connection):
            headers = {"Content-Type": "application/x-ndjson"} if body else {}
            connection.request(method, path, body.encode(), headers)
            answer = connection.getresponse()
            return answer.status, answer.read()

    def ensure_index(self, index: str) -> None:
        """Create an index unless it exists."""
        status, answer = self.request("PUT", f"/{quote(index, safe='')}")
        if status >= 300 and b"already_exists" not in answer:
            raise ConnectionError(
                f"creating {index} failed with HTTP {status}: {answer!r}"
            )

    def send(self, entries: Sequence[str]) -> list[str]:
        """Index some bulk entries, and return the server's verdict on each.

        Entries that the server is too busy for are sent again, after ever longer waits.
        """
        outcomes: dict[int, str] = {}
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            waiting = [place for place in range(len(entries)) if place not in outcomes]
            body = "".join(f"{entries[place]}\n" for place in waiting)
            status, answer = self.request("POST", "/_bulk", body)
            if status in _RETRYABLE_STATUS_CODES:
                continue
            if status >= 300:
                raise ConnectionError(
                    f"a bulk request failed with HTTP {status}: {answer!r}"
                )
            for place, item in zip(waiting, json.loads(answer)["items"], strict=True):
                verdict = item["index"]
                if verdict["status"] not in _RETRYABLE_STATUS_CODES:
                    outcomes[place] = verdict.get("result") or verdict["error"]["type"]
            if len(outcomes) == len(entries):
                return [outcomes[place] for place in range(len(entries))]
        raise ConnectionError(
            f"the server was still busy after {self.attempts} attempts"
        )


def plan_load(records: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """A dry run of `load_index`, which sizes the load. Every outcome is 'not_sent'."""
    return (
        _build_bulk_entries(records, index)
        .drop("entry")
        .withColumn("outcome", F.lit(NOT_SENT))
    )


def load_index(
    records: DataFrame, server: SearchServer, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Send all records now, and return each ``record_id`` with its ``n_bytes`` and ``outcome``.

    The outcome is 'created', 'updated', or the kind of error for which the server refused the
    record. A repeated task only overwrites its own records.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "entry", MAX_REQUEST_BYTES):
            yield batch, [
                pa.array(server.send(batch["entry"].to_pylist()), pa.string())
            ]

    server.ensure_index(index)
    return materialize(
        map_columns_in_batches(
            _build_bulk_entries(records, index), ["entry"], "outcome string", send
        )
    )


def require_accepted(outcomes: DataFrame) -> DataFrame:
    """Pass on the outcomes of a load, unless the server refused a record."""
    refused = outcomes.filter(~F.col("outcome").isin(*ACCEPTED_OUTCOMES))
    kinds = refused.groupBy("outcome").agg(F.count("*"), F.min("record_id")).collect()
    if kinds:
        reasons = (
            f"{n} refused with {why}, such as {example}" for why, n, example in kinds
        )
        raise RecordsRejectedError("; ".join(reasons))
    return outcomes


def _build_bulk_entries(records: DataFrame, index: str) -> DataFrame:
    entries = records.select("record_id", bulk_entry(index).alias("entry"))
    return entries.withColumn("n_bytes", F.octet_length("entry").cast("bigint") + 1)
