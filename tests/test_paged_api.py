"""The paginated reader: offsets planned on the driver, pages fetched by tasks, retries logged.

Responses are made up for the test and replayed from files; waits are scaled to zero.
"""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from claimspark.plans.ingest import live_pages
from claimspark.plans.run_dates import run_date_backfill
from claimspark.sources.api_pages import fetch_audit, fetch_pages
from claimspark.sources.paged_api import PagedApiSource, Response, read_pull

# Python workers cannot import this file, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Replay:
    """Answers from a folder: ``<offset>.json`` is a page, ``<offset>-<attempt>.json`` one whole response."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, offset: int, size: int, year: int, attempt: int) -> Response:
        response = os.path.join(self.folder, f"{offset}-{attempt}.json")
        if os.path.exists(response):
            with open(response, encoding="utf-8") as file:
                return Response(**json.load(file))
        page = os.path.join(self.folder, f"{offset}.json")
        if not os.path.exists(page):
            return Response(200, None, "[]")
        with open(page, encoding="utf-8") as file:
            return Response(200, None, file.read())


class ReplaySource(PagedApiSource):
    @classmethod
    def name(cls) -> str:
        return "replayed_api"

    def transport(self):
        return Replay(self.options["url"])


def write_pages(folder, counts, size):
    for index, n in enumerate(counts):
        records = [{"rndrng_npi": f"{1000000000 + index * size + i}", "tot_srvcs": 5} for i in range(n)]
        with open(os.path.join(folder, f"{index * size}.json"), "w", encoding="utf-8") as fh:
            json.dump(records, fh)


def write_response(folder, offset, attempt, status, retry_after=None, body=None):
    with open(os.path.join(folder, f"{offset}-{attempt}.json"), "w", encoding="utf-8") as fh:
        json.dump({"status": status, "retry_after": retry_after, "body": body}, fh)


def pull(spark, folder, size, **extra):
    return read_pull(spark, "part_b", 2022, ReplaySource, url=folder, page_size=size, backoff_scale=0, fetch_id=7, **extra)


@pytest.mark.parametrize(
    "counts, records, pages",
    [([3], 3, 1), ([5, 5, 0], 10, 3), ([5, 2], 7, 2), ([5] * 9 + [1], 46, 10)],
)
def test_pulls_read_every_page(spark, scratch, counts, records, pages):
    write_pages(scratch, counts, 5)
    rows = pull(spark, scratch, 5, max_concurrency=3)
    chosen = fetch_pages(rows).collect()
    assert len(chosen) == pages
    assert sum(r["records"] for r in chosen) == records


def test_retries_are_logged_and_recovered(spark, scratch):
    write_pages(scratch, [5, 5, 2], 5)
    write_response(scratch, 5, 1, 429, "0")
    write_response(scratch, 5, 2, None)
    write_response(scratch, 10, 1, 502, body="Bad Gateway")
    rows = pull(spark, scratch, 5, max_concurrency=1)
    audit = fetch_audit(rows).collect()[0]
    assert audit["status"] == "complete" and audit["records"] == 12
    assert audit["retries"] >= 3


def test_pull_too_long_is_refused(spark, scratch):
    write_pages(scratch, [5] * 6, 5)
    with pytest.raises(Exception, match="more than 3 pages"):
        pull(spark, scratch, 5, max_pages=3).collect()


def test_unknown_dataset(spark, scratch):
    with pytest.raises(Exception, match="unknown dataset"):
        read_pull(spark, "part_c", 2022, ReplaySource, url=scratch).collect()


def test_pull_without_records_fails(spark, scratch):
    write_pages(scratch, [0], 5)
    with pytest.raises(Exception, match="part_b 2022 returned no records"):
        pull(spark, scratch, 5).collect()


def test_live_pulls_are_landed(spark, scratch, tiny):
    """Live answers take the way of recorded ones: this made-up pull lacks required columns."""
    write_pages(scratch, [5, 2], 5)
    pages = live_pages(spark, {"part_b": scratch}, [2022], ReplaySource, page_size=5)
    outcomes = {(r.dataset, r.claim_year): r.outcome for r in run_date_backfill(spark, tiny, pages=pages).collect()}
    assert outcomes[("part_b", 2022)] == "missing_columns"
    assert outcomes[("part_a", 2022)] == "no_records"
