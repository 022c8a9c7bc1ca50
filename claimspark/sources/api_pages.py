"""Responses of the paginated extract service, turned into extracts and records.

A pull ("fetch") requests a dataset-year page by page (offset = k x page size).
A request may fail (429 rate limit, 5xx, timeout) and be retried; an offset may
be answered twice with the same body. The page at an offset is its successful
response with the lowest attempt. Reading stops after the first page holding
fewer records than the page size, and a pull is complete when every offset up
to that page was answered and it needs at most ``MAX_PAGES`` pages. Reaching
the page limit without a short page leaves the pull incomplete rather than
silently truncated.

Page selection only aggregates small per-page facts (offset, attempt, record
count); response bodies are parsed once, in the tasks that read them, and never
shuffled before they are exploded into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import MAX_PAGES
from claimspark.session import checkpoint

RECORDS_SCHEMA = "array<map<string,string>>"

# A JSON number after its key. Quoted before parsing, it keeps its text (57.30, 1e5).
NUMBER_VALUE = r'(?<=[^\\]":\s{0,4})(-?[0-9][0-9.eE+-]*)'


def _page_facts(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "fetch_id",
        "dataset",
        "year",
        "page_offset",
        "page_size",
        "attempt",
        "http_status",
        "requested_at",
        F.when(F.col("http_status") == 200, F.json_array_length("body")).alias("records"),
    )


def fetch_pages(pages: DataFrame, max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Pages chosen for each complete fetch: fetch_id, dataset, year, page_offset, page_id,
    records, is_last. Incomplete fetches yield no rows. ``max_pages`` of None sets no limit."""
    # One shuffle by pull: every grouping and join below is keyed by fetch_id
    # first, so they all reuse this partitioning. A pull has at most a few
    # requests per page and a bounded number of pages, and bodies are not moved.
    # The per-page facts are checkpointed once, so each body is measured once.
    facts = _page_facts(pages).repartition("fetch_id")
    ok = checkpoint(
        # A 200 response whose body is cut off has no record count and counts as failed.
        facts.where((F.col("http_status") == 200) & F.col("records").isNotNull())
        .groupBy("fetch_id", "page_offset")
        .agg(
            F.min_by(F.struct("page_id", "records"), F.struct("attempt", "page_id")).alias("_best"),
            F.first("dataset").alias("dataset"),
            F.first("year").alias("year"),
            F.max("page_size").alias("page_size"),
        )
        .select(
            "fetch_id",
            "dataset",
            "year",
            "page_offset",
            "page_size",
            F.col("_best.page_id").alias("page_id"),
            F.coalesce(F.col("_best.records"), F.lit(0)).alias("records"),
        )
    )
    short = F.col("records") < F.col("page_size")
    stops = ok.groupBy("fetch_id").agg(
        F.min(F.when(short, F.col("page_offset"))).alias("_stop"), F.max("page_size").alias("_size")
    )
    upto = ok.join(stops, "fetch_id").where(F.col("page_offset") <= F.col("_stop"))
    # Offsets answered up to the stop page must be exactly 0, size, 2 x size, ..., stop.
    complete = (
        upto.groupBy("fetch_id", "_stop", "_size")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("page_offset") % F.col("_size") != 0).alias("_odd"))
        .where(
            (F.col("_n") == F.col("_stop") / F.col("_size") + 1)
            & (F.col("_odd") == 0)
            & (F.lit(True) if max_pages is None else F.col("_n") <= F.lit(max_pages))
        )
        .select("fetch_id")
    )
    chosen = upto.join(complete, "fetch_id")
    return chosen.select(
        "fetch_id",
        "dataset",
        "year",
        "page_offset",
        "page_id",
        F.col("records").cast("int").alias("records"),
        (F.col("page_offset") == F.col("_stop")).alias("is_last"),
    )


def fetch_audit(pages: DataFrame, max_pages: int = MAX_PAGES, chosen: DataFrame | None = None) -> DataFrame:
    """One row per fetch: requests, retries, pages and records used, status, last request time.

    ``chosen`` may pass the already computed ``fetch_pages`` result.
    """
    per_fetch = pages.select("fetch_id", "dataset", "year", "http_status", "requested_at").groupBy("fetch_id").agg(
        F.first("dataset").alias("dataset"),
        F.first("year").alias("year"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("retries"),
        F.max("requested_at").alias("last_requested_at"),
    )
    chosen = chosen if chosen is not None else fetch_pages(pages, max_pages)
    used = chosen.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages_used"), F.sum("records").cast("bigint").alias("records")
    )
    joined = per_fetch.join(used, "fetch_id", "left")
    status = (
        F.when(F.col("pages_used").isNull(), "incomplete").when(F.col("records") == 0, "empty").otherwise("complete")
    )
    return joined.select(
        "fetch_id",
        "dataset",
        "year",
        "requests",
        "retries",
        F.coalesce("pages_used", F.lit(0)).cast("bigint").alias("pages_used"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        status.alias("status"),
        "last_requested_at",
    )


def page_records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per JSON object of the chosen pages: fetch_id, year, page_offset,
    record_index and ``record`` (a map of the object's keys to text values).

    The chosen-page list is tiny (a few facts per page) and is joined by page id,
    so each body is parsed where it is read.
    """
    ids = chosen.select("page_id", F.col("page_offset").alias("_offset"))
    bodies = pages.select("page_id", "fetch_id", "year", "body").join(ids, "page_id")
    return bodies.select(
        "fetch_id",
        "year",
        F.col("_offset").alias("page_offset"),
        F.posexplode(F.from_json(F.regexp_replace("body", NUMBER_VALUE, '"$1"'), RECORDS_SCHEMA)).alias("record_index", "record"),
    )


def record_value(record, name: str):
    """Value of the key matching ``name`` ignoring case (the first such key), NULL when absent."""
    target = name.lower()
    return F.try_element_at(F.map_values(F.map_filter(record, lambda k, v: F.lower(k) == F.lit(target))), F.lit(1))


def project_record(records: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Project record maps onto ``columns`` (matched ignoring case); absent keys and JSON null give NULL.

    Keys are matched by filtering the map rather than re-keying it, so an object
    that spells one column in two cases cannot make the row fail.
    """
    return records.select(*keep, *[record_value(F.col("record"), c).alias(c) for c in columns])


def observed_keys(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """(dataset, unit, key): distinct keys (original case) of all records of each pull.

    Each page is reduced to its different keys where it is read; no value is parsed
    or moved. ``unit`` is the pull id as text.
    """
    bodies = pages.select("page_id", "body").join(chosen.select("page_id", "dataset", "fetch_id"), "page_id")
    keys = F.array_distinct(F.flatten(F.array_compact(F.transform(F.from_json("body", "array<string>"), F.json_object_keys))))
    return bodies.select("dataset", F.col("fetch_id").cast("string").alias("unit"), F.explode(keys).alias("key")).distinct()
