"""Fetch and land the HTTP responses for crawl requests, distributed across executors.

This module only records raw attempts. They are parsed and validated downstream, in ``feeds``.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.functions.html_cards import cards_as_envelope
from skuloom.functions.workers import register_module_by_value
from skuloom.scratch import materialize

register_module_by_value(__name__)

# Retryable status codes. None means that no response was received.
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

_HEADER_TYPE = pa.struct({"header_name": pa.string(), "header_value": pa.string()})
_ATTEMPT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "page": pa.int64(),
        "response_id": pa.int64(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "headers": pa.list_(_HEADER_TYPE),
    }
)


class HttpResponse(NamedTuple):
    status_code: int | None
    body: str | None = None
    headers: Sequence[tuple[str, str]] = ()


def http_get(
    url: str, headers: Mapping[str, str], timeout: float = 20.0
) -> HttpResponse:
    """Send one GET request. Redirects are not followed, so they cannot bypass the allowlist."""
    parts = urlsplit(url)
    connection_cls = HTTPSConnection if parts.scheme == "https" else HTTPConnection
    connection = connection_cls(
        parts.hostname, parts.port or connection_cls.default_port, timeout=timeout
    )
    try:
        connection.request(
            "GET", f"{parts.path or '/'}?{parts.query}", headers=dict(headers)
        )
        response = connection.getresponse()
        return HttpResponse(
            response.status,
            response.read().decode(errors="replace"),
            response.getheaders(),
        )
    finally:
        connection.close()


@dataclass(frozen=True)
class Fetcher:
    """Fetches pages with retries. Replace ``get`` to use a proxy, credentials or a browser."""

    get: Callable[[str, Mapping[str, str]], HttpResponse] = http_get
    attempts: int = 3
    pause_seconds: float = 0.01

    def land(self, requests: DataFrame) -> DataFrame:
        """Fetch ``requests``, which carry their supplier's saved ``etag``, and return all attempts.

        The result is materialized, so downstream actions never refetch. ``response_id`` is the
        attempt number within a page.
        """
        crawl_params = requests.select(
            "request_id", "source_kind", "url", "start_page", "etag"
        )
        repartitioned_df = crawl_params.repartition(
            requests.sparkSession.sparkContext.defaultParallelism
        )
        return materialize(
            repartitioned_df.mapInArrow(
                self._attempts, from_arrow_schema(_ATTEMPT_SCHEMA)
            )
        )

    def _attempts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                for attempt in self._crawl(**request):
                    yield pa.RecordBatch.from_pylist([attempt], _ATTEMPT_SCHEMA)

    def _crawl(
        self, request_id: int, source_kind: str, url: str, start_page: int, etag: str
    ) -> Iterator[dict]:
        # Send the ETag only on a fresh start: a 304 mid-crawl would leave the catalog incomplete.
        headers = {"If-None-Match": etag} if etag and start_page == 0 else {}
        base_url, page, visited_pages = url.partition("#")[0], start_page, set()
        while page is not None and page not in visited_pages:
            visited_pages.add(page)
            page_url = f"{base_url}{'&' if '?' in base_url else '?'}page={page}"
            for attempt in range(self.attempts):
                time.sleep(self.pause_seconds * random.uniform(1, 2) * 2**attempt)
                try:
                    response = self.get(page_url, {"User-Agent": "skuloom", **headers})
                except (OSError, HTTPException, ValueError):
                    response = HttpResponse(None)
                yield dict(
                    response._asdict(),
                    request_id=request_id,
                    page=page,
                    response_id=attempt,
                )
                if response.status_code not in TRANSIENT_STATUSES:
                    break
            headers = {}
            page = _parse_next_page(source_kind, page, response)


def _parse_next_page(source_kind: str, page: int, response: HttpResponse) -> int | None:
    if response.status_code not in range(200, 300) or not response.body:
        return None
    json_text = (
        cards_as_envelope(response.body, page)
        if source_kind == "html"
        else response.body
    )
    try:
        match json.loads(json_text or "null"):
            case [_, *_] if source_kind == "dynamic":
                return page + 1
            case {"next_page": int() | str() as token} if (
                token and abs(int(token)) < 2**63
            ):
                return int(token)
            case {"next_page": float() as token} if (
                token.is_integer() and 0 < abs(token) < 2**63
            ):
                return int(token)
    except ValueError:
        pass
    return None
