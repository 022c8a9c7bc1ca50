"""Builders of small input table folders for tests.

Rows are made up for the tests; every builder writes ``<folder>/<table>.parquet``
with the schema of the real extract tables, so jobs read them like real input.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from claimspark.config import PART_B_RAW_COLUMNS

PART_B_SCHEMA = "batch_id string, year int, extracted_at timestamp, " + ", ".join(f"{c} string" for c in PART_B_RAW_COLUMNS)

BATCH_SCHEMA = "batch_id string, dataset string, claim_year int, run_date date, trigger string, status string, logged_at timestamp"

UTC = timezone.utc


def part_b_row(batch_id, year, npi, code, services, benes, payment, allowed, charge, name="Provider", specialty="Cardiology", state="CA", **extra):
    row = {c: None for c in PART_B_RAW_COLUMNS}
    row.update(
        rndrng_npi=npi,
        rndrng_prvdr_last_org_name=name,
        rndrng_prvdr_type=specialty,
        rndrng_prvdr_state_abrvtn=state,
        hcpcs_cd=code,
        hcpcs_desc=f"Procedure {code}",
        hcpcs_drug_ind="N",
        tot_benes=benes,
        tot_srvcs=services,
        avg_mdcr_alowd_amt=allowed,
        avg_submtd_chrg=charge,
        avg_mdcr_pymt_amt=payment,
    )
    row.update(extra)
    return (batch_id, year, datetime(2024, 6, 1, tzinfo=UTC)) + tuple(row[c] for c in PART_B_RAW_COLUMNS)


def success_runs(years, dataset="part_b"):
    """One complete run per claim year, as the run log records it (start and outcome rows)."""
    rows = []
    for y in years:
        bid = f"{dataset}_{y}_run"
        rows.append((bid, dataset, y, datetime(2024, 6, 1).date(), "backfill", "running", datetime(2024, 6, 1, 6, tzinfo=UTC)))
        rows.append((bid, dataset, y, datetime(2024, 6, 1).date(), "backfill", "success", datetime(2024, 6, 1, 7, tzinfo=UTC)))
    return rows


def write_folder(spark: SparkSession, folder: str, contract_source: str, part_b=None, batches=None, extra: dict | None = None) -> str:
    """Write a table folder: Part B rows, run log, and the column contract copied from a real folder."""
    spark.read.parquet(f"{contract_source}/column_contract.parquet").write.parquet(f"{folder}/column_contract.parquet")
    if part_b is not None:
        spark.createDataFrame(part_b, PART_B_SCHEMA).write.parquet(f"{folder}/partb_landed.parquet")
    if batches is not None:
        spark.createDataFrame(batches, BATCH_SCHEMA).write.parquet(f"{folder}/extract_batches.parquet")
    for name, (rows, schema) in (extra or {}).items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
