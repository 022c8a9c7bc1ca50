"""Staging: trim, rename and type raw extract rows, then drop unusable rows.

Staging is row-local: a projection and a filter that Spark fuses into the scan's
code-generated stage, with no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import AS_OF, FIRST_CLAIM_YEAR, PART_A_STAGING
from claimspark.functions.numbers import fits_type, parse_typed


def staged_columns(raw_columns: list[str], mapping: dict[str, tuple[str, str]]):
    """Typed projections of the raw columns that the mapping names, in raw order."""
    cols = []
    for raw in raw_columns:
        if raw in mapping:
            name, staged_type = mapping[raw]
            cols.append(parse_typed(F.col(raw), staged_type).alias(name))
    return cols


def contract_mapping(contract: DataFrame, dataset: str) -> dict[str, tuple[str, str]]:
    """raw column -> (staged name, staged type) from the column contract table.

    The contract is a small metadata table (a few dozen rows); collecting it only
    shapes the projection.
    """
    rows = contract.where(F.col("dataset") == dataset).select("column_name", "staged_name", "staged_type").collect()
    return {r["column_name"].lower(): (r["staged_name"], r["staged_type"]) for r in rows}


def year_upper_bound(as_of: datetime) -> int:
    return as_of.year


def stage_part_b(current: DataFrame, mapping: dict[str, tuple[str, str]], as_of: datetime = AS_OF) -> DataFrame:
    """Staged Part B rows: 16 typed columns plus dbt_loaded_at, filtered as the staging model does."""
    raw_order = [c for c in current.columns if c.lower() in mapping and c.lower() != "year"]
    cols = []
    for raw in raw_order:
        name, staged_type = mapping[raw.lower()]
        cols.append(parse_typed(F.col(raw), staged_type).alias(name))
    year_name = mapping.get("year", ("claim_year", "int"))[0]
    staged = current.select(
        *cols,
        F.col("year").cast("int").alias(year_name),
        F.lit(as_of).cast("timestamp").alias("dbt_loaded_at"),
    )
    return staged.where(
        F.col("provider_npi").isNotNull()
        & F.col("hcpcs_code").isNotNull()
        & (F.col("total_services") > 0)
        & (F.col("avg_medicare_payment") >= 0)
        & F.col(year_name).between(FIRST_CLAIM_YEAR, year_upper_bound(as_of))
    )


def part_b_drop_condition(mapping: dict[str, tuple[str, str]], as_of: datetime = AS_OF):
    """Column that is true when staging would drop a raw Part B row."""
    npi = parse_typed(F.col("rndrng_npi"), mapping["rndrng_npi"][1])
    code = parse_typed(F.col("hcpcs_cd"), mapping["hcpcs_cd"][1])
    services = parse_typed(F.col("tot_srvcs"), mapping["tot_srvcs"][1])
    payment = parse_typed(F.col("avg_mdcr_pymt_amt"), mapping["avg_mdcr_pymt_amt"][1])
    kept = (
        npi.isNotNull()
        & code.isNotNull()
        & (services > 0)
        & (payment >= 0)
        & F.col("year").between(FIRST_CLAIM_YEAR, year_upper_bound(as_of))
    )
    return ~F.coalesce(kept, F.lit(False))


def typed_raw_columns(mapping: dict[str, tuple[str, str]], raw_columns: list[str]) -> list[tuple[str, str]]:
    """(raw column, staged type) of the non-text columns, year excepted, in raw order."""
    return [
        (raw, mapping[raw][1])
        for raw in raw_columns
        if raw in mapping and raw != "year" and mapping[raw][1] != "string"
    ]


def rejected_values(current: DataFrame, mapping: dict[str, tuple[str, str]], raw_columns: list[str]) -> DataFrame:
    """One row per raw row and typed column whose non-NULL value does not fit its type.

    The per-column checks are one projection into an array of structs, exploded
    once: a single pass over the rows, no shuffle.
    """
    checks = typed_raw_columns(mapping, raw_columns)
    entries = F.array(
        *[
            F.struct(
                F.lit(raw).alias("column_name"),
                F.col(raw).alias("raw_value"),
                (F.col(raw).isNotNull() & ~fits_type(F.col(raw), staged_type)).alias("bad"),
            )
            for raw, staged_type in checks
        ]
    )
    bad = F.filter(entries, lambda e: e["bad"])
    return (
        current.select("batch_id", "year", "rndrng_npi", "hcpcs_cd", F.explode(bad).alias("_e"))
        .select(
            "batch_id",
            "year",
            "rndrng_npi",
            "hcpcs_cd",
            F.col("_e.column_name").alias("column_name"),
            F.col("_e.raw_value").alias("raw_value"),
        )
    )


def has_bad_value(mapping: dict[str, tuple[str, str]], raw_columns: list[str]):
    """True when any typed raw column holds a non-NULL value that does not fit."""
    cond = F.lit(False)
    for raw, staged_type in typed_raw_columns(mapping, raw_columns):
        cond = cond | (F.col(raw).isNotNull() & ~fits_type(F.col(raw), staged_type))
    return cond


def stage_part_a(current: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Staged Part A rows: hospital (CCN) and diagnosis group (DRG) keys, discharges as volume."""
    cols = staged_columns(current.columns, PART_A_STAGING)
    staged = current.select(
        *cols,
        F.col("year").cast("int").alias("claim_year"),
        F.lit(as_of).cast("timestamp").alias("loaded_at"),
    )
    return staged.where(
        F.col("provider_ccn").isNotNull()
        & F.col("drg_code").isNotNull()
        & (F.col("total_discharges") > 0)
        & (F.col("avg_medicare_payment") >= 0)
        & F.col("claim_year").between(FIRST_CLAIM_YEAR, year_upper_bound(as_of))
    )
