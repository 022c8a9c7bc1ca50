"""Reading a paginated extract service with Spark: the driver plans pages, executors fetch them.

``PagedApiSource`` is a Python data source (format ``"paged_api"``). The driver
finds the last page of a pull with a doubling probe followed by a bisection
(about 2 log2 n requests), then splits the page offsets into ranges; each
executor task fetches its range. Every request is returned as one row in the
layout of the ``api_pages`` table (pull id, offset, attempt, status, body), so
the recorded pulls feed the same page selection, validation and landing jobs.

Requests follow the service's rules: ``filter[year]``, ``size`` and ``offset``
parameters; a rate-limit answer (429) waits for its ``Retry-After`` (30 s when
absent); timeouts, connection errors and 5xx answers are retried with
exponential waits clamped to 4-60 s; up to 5 attempts per page; other HTTP
errors fail the read. A pull without records fails as well. A pull needing more than ``max_pages`` pages raises
instead of being cut short.

Requests go to the ``url`` option by HTTP; a subclass of ``PagedApiSource`` may
bring another ``transport``.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DATASETS = ("part_a", "part_b")

SCHEMA = (
    "page_id bigint, fetch_id bigint, dataset string, year int, page_offset bigint, page_size int, attempt int, "
    "http_status int, retry_after string, requested_at timestamp, body string"
)

MAX_ATTEMPTS = 5
TIMEOUT_SECONDS = 30
DEFAULT_RETRY_AFTER = 30.0
BACKOFF_MIN, BACKOFF_MAX = 4.0, 60.0


@dataclass
class Response:
    status: int | None
    retry_after: str | None
    body: str | None


class HttpTransport:
    """GET requests against the extract service's data endpoint."""

    def __init__(self, url: str):
        self.url = url

    def get(self, offset: int, size: int, year: int, attempt: int) -> Response:
        query = urllib.parse.urlencode({"filter[year]": year, "size": size, "offset": offset})
        request = urllib.request.Request(f"{self.url}?{query}", headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as resp:
                return Response(resp.status, None, resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            return Response(err.code, err.headers.get("Retry-After"), err.read().decode("utf-8", "replace"))
        except (urllib.error.URLError, TimeoutError, ConnectionError):
            return Response(None, None, None)


def new_fetch_id(name: str) -> int:
    """Id of a pull; 31 bits, so that ``page_id`` fits a signed 64-bit number."""
    return zlib.crc32(name.encode()) >> 1


def page_id(fetch_id: int, page_index: int, attempt: int) -> int:
    return (fetch_id << 32) | (page_index << 8) | attempt


def fetch_page(transport, fetch_id, dataset, year, index, size, scale, rows):
    """Fetch one page with retries, appending one row per request; returns the record count or None."""
    offset = index * size
    for attempt in range(1, MAX_ATTEMPTS + 1):
        requested = datetime.now(timezone.utc)
        resp = transport.get(offset, size, year, attempt)
        rows.append((page_id(fetch_id, index, attempt), fetch_id, dataset, year, offset, size, attempt, resp.status, resp.retry_after, requested, resp.body))
        if resp.status == 200:
            return len(json.loads(resp.body or "[]"))
        if resp.status == 429:
            wait = float(resp.retry_after) if resp.retry_after else DEFAULT_RETRY_AFTER
        elif resp.status is None or resp.status >= 500:
            wait = min(max(BACKOFF_MIN, 2.0**attempt), BACKOFF_MAX)
        else:
            raise RuntimeError(f"page at offset {offset} failed with HTTP {resp.status}")
        if attempt < MAX_ATTEMPTS:
            time.sleep(wait * scale)
    return None


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, transport):
        dataset = options.get("dataset")
        if dataset not in DATASETS:
            raise KeyError(f"unknown dataset {dataset!r}")
        self.transport = transport
        self.dataset = dataset
        self.year = int(options["year"])
        self.size = int(options.get("page_size", 5000))
        self.max_pages = int(options["max_pages"]) if options.get("max_pages") else sys.maxsize
        self.tasks = int(options.get("max_concurrency", 4))
        self.scale = float(options.get("backoff_scale", 1.0))
        self.fetch_id = int(options.get("fetch_id") or new_fetch_id(f"{dataset}/{self.year}/{time.time_ns()}"))

    def _records(self, index):
        return fetch_page(self.transport, self.fetch_id, self.dataset, self.year, index, self.size, self.scale, [])

    def _last_page(self) -> int:
        """Index of the first short page: doubling probe, then bisection."""
        full, probe = -1, 0
        while True:
            n = self._records(probe)
            if n is None:
                return probe
            if n == 0 and probe == 0:
                raise ValueError(f"pull of {self.dataset} {self.year} returned no records")
            if n < self.size:
                break
            full = probe
            if probe >= self.max_pages:
                raise ValueError(f"pull of {self.dataset} {self.year} needs more than {self.max_pages} pages")
            probe = min(max(1, probe * 2), self.max_pages)
        lo, hi = full, probe
        while hi - lo > 1:
            mid = (lo + hi) // 2
            n = self._records(mid)
            if n is not None and n >= self.size:
                lo = mid
            else:
                hi = mid
        if hi + 1 > self.max_pages:
            raise ValueError(f"pull of {self.dataset} {self.year} needs more than {self.max_pages} pages")
        return hi

    def partitions(self):
        last = self._last_page()
        count = last + 1
        step = max(1, -(-count // self.tasks))
        return [PageRange(i, min(i + step, count) - 1) for i in range(0, count, step)]

    def read(self, partition: PageRange):
        for index in range(partition.first, partition.last + 1):
            rows: list = []
            n = fetch_page(self.transport, self.fetch_id, self.dataset, self.year, index, self.size, self.scale, rows)
            yield from rows
            if n is None or n < self.size:
                break


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api").option("dataset", ...).option("year", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options), self.transport())

    def transport(self):
        """What answers the requests: an object with the ``get`` of ``HttpTransport``."""
        return HttpTransport(self.options["url"])


def read_pull(spark, dataset: str, year: int, source: type[PagedApiSource] = PagedApiSource, **options):
    """One pull as request rows in the api_pages layout."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("dataset", dataset).option("year", year)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
