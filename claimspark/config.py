"""Constants of the claims domain and of the reporting run."""

from __future__ import annotations

from datetime import datetime, timezone

# Reporting instant of the published tables: stamps audit columns, bounds claim
# years and anchors freshness. A daily run passes its own start time.
AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Claim years before this one are outside the public use files.
FIRST_CLAIM_YEAR = 2013

# Raw Part B columns in landed order (the extract's column names).
PART_B_RAW_COLUMNS = [
    "rndrng_npi",
    "rndrng_prvdr_last_org_name",
    "rndrng_prvdr_type",
    "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_city",
    "hcpcs_cd",
    "hcpcs_desc",
    "hcpcs_drug_ind",
    "tot_benes",
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_mdcr_alowd_amt",
    "avg_submtd_chrg",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
]

# Raw Part A columns in landed order.
PART_A_RAW_COLUMNS = [
    "rndrng_prvdr_ccn",
    "rndrng_prvdr_org_name",
    "rndrng_prvdr_state_abrvtn",
    "drg_cd",
    "drg_desc",
    "tot_dschrgs",
    "avg_submtd_cvrd_chrg",
    "avg_ttl_pymt_amt",
    "avg_mdcr_pymt_amt",
]

# Part A raw column -> (staged name, staged type).
PART_A_STAGING = {
    "rndrng_prvdr_ccn": ("provider_ccn", "string"),
    "rndrng_prvdr_org_name": ("provider_name", "string"),
    "rndrng_prvdr_state_abrvtn": ("provider_state", "string"),
    "drg_cd": ("drg_code", "string"),
    "drg_desc": ("drg_description", "string"),
    "tot_dschrgs": ("total_discharges", "int"),
    "avg_submtd_cvrd_chrg": ("avg_submitted_covered_charge", "decimal(18,2)"),
    "avg_ttl_pymt_amt": ("avg_total_payment", "decimal(18,2)"),
    "avg_mdcr_pymt_amt": ("avg_medicare_payment", "decimal(18,2)"),
}

# Accepted provider state codes: the 50 states, DC and the territories.
STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
    "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR VI GU AS MP"
).split()

# Accepted drug indicator flags.
DRUG_FLAGS = ["Y", "N"]

# Data-quality thresholds.
MIN_PART_A_ROWS = 800_000
PAYMENT_RANGE = ("0.01", "50000.00")
FRESHNESS_WARN_HOURS = 24
FRESHNESS_FAIL_HOURS = 48

# Outlier threshold in standard deviations.
OUTLIER_K = 2.0

# Paginated extract service limits.
MAX_PAGES = 500
