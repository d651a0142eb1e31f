"""REST services that list their tables in a catalogue and serve each as a JSON `value` array."""

from __future__ import annotations

import base64
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ganttry.common.ranking import latest_per_key
from ganttry.common.workspace import checkpoint

REQUEST_KEY = ["site", "url_path"]
TIMEOUT_SECONDS = 120

Transport = Callable[[str, Mapping[str, str]], str]


class Service(Protocol):
    """Client interface for the REST services of one or more sites."""

    def catalogues(self) -> DataFrame:
        """Return (site, payload) with the response body of each site's catalogue."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return (site, url_path, response_id, payload) per request, with a null ID on failure."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest successful response for each request from a response log."""

    responses: DataFrame

    def catalogues(self) -> DataFrame:
        return self._current("url_path = ''").select("site", "payload")

    def answer(self, requests: DataFrame) -> DataFrame:
        return requests.select(*REQUEST_KEY).join(
            self._current("url_path != ''"), REQUEST_KEY, "left"
        )

    def _current(self, condition: str) -> DataFrame:
        successful = self.responses.filter(f"http_status = 200 AND {condition}").select(
            *REQUEST_KEY, "fetched_at", "response_id", "payload"
        )
        return latest_per_key(
            successful, REQUEST_KEY, ["fetched_at", "response_id"]
        ).drop("fetched_at")


def http_get(url: str, headers: Mapping[str, str]) -> str:
    """GET `url` and return the response body. Headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpService:
    """Calls live services from executors using HTTP basic authentication.

    `base_urls` maps each site to its catalogue URL. At most `max_connections` tasks run
    concurrently, and each sleeps `pause` seconds before a request. A `transport` signals failure by
    raising OSError. Responses are checkpointed, so requests are resent only if a task is lost.
    """

    spark: SparkSession
    base_urls: Mapping[str, str] = field(repr=False)
    user: str = field(repr=False)
    password: str = field(repr=False)
    pause: float = 0.1
    max_connections: int = 4
    transport: Transport = http_get

    def catalogues(self) -> DataFrame:
        sites = pa.table(
            {"site": list(self.base_urls), "url_path": [""] * len(self.base_urls)}
        )
        return self.answer(self.spark.createDataFrame(sites)).select("site", "payload")

    def answer(self, requests: DataFrame) -> DataFrame:
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        base_urls = dict(self.base_urls)
        pause = self.pause
        transport = self.transport

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(dict.fromkeys([*REQUEST_KEY, "payload"], pa.string()))
            for request in (row for batch in batches for row in batch.to_pylist()):
                time.sleep(pause)
                url = f"{base_urls[request['site']].rstrip('/')}/{request['url_path']}"
                try:
                    payload = transport(url, {"Authorization": f"Basic {token}"})
                except (OSError, HTTPException):
                    payload = None
                yield pa.RecordBatch.from_pylist(
                    [{**request, "payload": payload}], schema
                )

        throttled = requests.select(*REQUEST_KEY).repartition(
            self.max_connections, *REQUEST_KEY
        )
        responses = throttled.mapInArrow(
            fetch_partition, "site string, url_path string, payload string"
        )
        return checkpoint(responses).selectExpr(
            *REQUEST_KEY,
            "if(payload IS NULL, NULL, xxhash64(site, url_path, payload)) AS response_id",
            "payload",
        )
