"""Page selection of paginated pulls: stop rules, retries and completeness.

The response rows are made up for the test; bodies are JSON arrays of small
objects, as the extract service returns them.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from claimspark.sources.api_pages import fetch_audit, fetch_pages

SCHEMA = (
    "page_id bigint, fetch_id bigint, dataset string, year int, page_offset bigint, page_size int, attempt int, "
    "http_status int, retry_after string, requested_at timestamp, body string"
)


def body(n, start=0):
    return json.dumps([{"rndrng_npi": str(1000000000 + start + i), "tot_srvcs": 5} for i in range(n)])


class Pulls:
    def __init__(self):
        self.rows = []

    def add(self, fetch_id, offset, status, n=0, size=5, attempt=1):
        page_id = len(self.rows) + 1
        text = body(n, offset) if status == 200 else ("Bad Gateway" if status else None)
        self.rows.append((page_id, fetch_id, "part_b", 2022, offset, size, attempt, status, None, datetime(2024, 1, 1, tzinfo=timezone.utc), text))
        return self


def pages_of(spark, pulls):
    return spark.createDataFrame(pulls.rows, SCHEMA)


def chosen(spark, pulls):
    return {(r["fetch_id"], r["page_offset"]): r for r in fetch_pages(pages_of(spark, pulls)).collect()}


def test_stop_rules(spark):
    p = Pulls()
    p.add(1, 0, 200, 3)  # one short page
    p.add(2, 0, 200, 5).add(2, 5, 200, 5).add(2, 10, 200, 0)  # full, full, empty
    p.add(3, 0, 200, 5).add(3, 5, 200, 2)  # full, short
    p.add(4, 0, 200, 0)  # empty first page: complete, no records
    got = chosen(spark, p)
    assert got[(1, 0)]["records"] == 3 and got[(1, 0)]["is_last"]
    assert [got[(2, o)]["records"] for o in (0, 5, 10)] == [5, 5, 0]
    assert got[(2, 10)]["is_last"] and not got[(2, 0)]["is_last"]
    assert got[(3, 5)]["records"] == 2
    assert got[(4, 0)]["records"] == 0
    audit = {r["fetch_id"]: r for r in fetch_audit(pages_of(spark, p)).collect()}
    assert audit[4]["status"] == "empty" and audit[2]["records"] == 10 and audit[3]["status"] == "complete"


def test_retries_and_incomplete_pulls(spark):
    p = Pulls()
    p.add(1, 0, 429).add(1, 0, 200, 5, attempt=2).add(1, 5, None).add(1, 5, 200, 1, attempt=2)
    p.add(2, 0, 200, 5).add(2, 5, 502).add(2, 5, 502, attempt=2).add(2, 5, 502, attempt=3)  # gave up
    p.add(3, 0, 200, 5).add(3, 0, 200, 5, attempt=2).add(3, 5, 200, 4)  # offset answered twice
    p.add(4, 0, 200, 5).add(4, 10, 200, 1)  # offset 5 never answered
    got = chosen(spark, p)
    assert {k for k in got if k[0] == 1} == {(1, 0), (1, 5)}
    assert got[(1, 0)]["page_id"] == 2
    assert not any(k[0] == 2 for k in got)
    assert got[(3, 0)]["page_id"] == 9
    assert not any(k[0] == 4 for k in got)
    audit = {r["fetch_id"]: r for r in fetch_audit(pages_of(spark, p)).collect()}
    assert audit[1]["retries"] == 2 and audit[1]["requests"] == 4
    assert audit[2]["status"] == "incomplete" and audit[2]["records"] == 0 and audit[2]["pages_used"] == 0


def test_page_limit(spark):
    p = Pulls()
    for k in range(4):
        p.add(1, k * 5, 200, 5 if k < 3 else 1)
    assert len(fetch_pages(pages_of(spark, p), max_pages=4).collect()) == 4
    assert fetch_pages(pages_of(spark, p), max_pages=3).count() == 0
