"""Claim-level and procedure-level operators over staged Part B rows.

Group statistics that are compared back to rows (procedure peers, specialty
peers) are computed as aggregates and joined back, never as a window over the
group: a hot procedure code or specialty then costs one partial row per task in
the shuffle, and the joined-back side (one row per group) is broadcast after a
row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import OUTLIER_K
from claimspark.functions.keys import surrogate_key
from claimspark.functions.ratios import beyond, deviation, safe_ratio, z_score
from claimspark.operators.aggregates import exact_mean, exact_median, null_safe_join, ranks, rows_before
from claimspark.operators.joins import broadcast_if_small, skew_split_join
from claimspark.session import checkpoint



def service_cost():
    """Services x payment of a staged row: the row's total Medicare cost (exact decimal)."""
    return F.col("total_services") * F.col("avg_medicare_payment")


def exact_cost_sum(expr=None, name: str = "total_cost"):
    """Exact decimal sum of services x payment."""
    return F.sum(service_cost() if expr is None else expr).cast("decimal(38,2)").alias(name)


def procedure_rollup(staged: DataFrame) -> DataFrame:
    """Per (hcpcs_code, claim_year): providers, rows, services, total and weighted mean payment."""
    agg = staged.groupBy("hcpcs_code", "claim_year").agg(
        F.count_distinct("provider_npi").alias("providers"),
        F.count(F.lit(1)).alias("rows_count"),
        F.sum("total_services").cast("bigint").alias("total_services"),
        exact_cost_sum(name="total_payment"),
    )
    return agg.select(
        "hcpcs_code",
        "claim_year",
        F.col("providers").cast("bigint").alias("providers"),
        "rows_count",
        "total_services",
        "total_payment",
        safe_ratio(F.col("total_payment"), F.col("total_services")).alias("weighted_avg_payment"),
    )


def procedure_benchmarks(staged: DataFrame) -> DataFrame:
    """National (code, year) and state (code, year, state) payment benchmarks.

    The staged rows are read once and counted by code, year, state and payment.
    Mean, deviation and median of both levels follow from these counts.
    """
    keys = ["hcpcs_code", "claim_year", "provider_state", "level"]
    payment = F.col("avg_medicare_payment").alias("payment")
    by_state = checkpoint(staged.groupBy(*keys[:3], payment).agg(F.count(F.lit(1)).alias("times")))
    national = by_state.groupBy("hcpcs_code", "claim_year", "payment").agg(F.sum("times").alias("times"))
    levels = national.select("*", F.lit(None).cast("string").alias("provider_state"), F.lit("national").alias("level")).unionByName(
        by_state.withColumn("level", F.lit("state"))
    )
    paid = F.when(F.col("payment").isNotNull(), F.col("times"))
    means = levels.groupBy(*keys).agg(
        F.sum("times").alias("rows_count"), F.sum(paid).alias("_paid"), (F.sum(F.col("payment") * F.col("times")).cast("double") / F.sum(paid)).alias("mean_payment")
    )
    # Squares are taken of the distances to the mean, which keeps them exact enough for any amount.
    distance = F.col("payment").cast("double") - F.col("mean_payment")
    spread = null_safe_join(levels, means, keys).groupBy(*keys, "rows_count", "mean_payment", "_paid").agg(
        F.sum(distance * distance * F.col("times")).alias("_squares"), (F.min("payment") < F.max("payment")).alias("_varies")
    )
    stddev = F.when(F.col("_paid") > 1, F.when(F.col("_varies"), F.sqrt(F.col("_squares") / (F.col("_paid") - 1))).otherwise(0.0))
    median = exact_median(levels, keys, "payment", "median_payment", times="times")
    return null_safe_join(spread, median, keys).select(*keys, "rows_count", "mean_payment", "median_payment", stddev.alias("stddev_payment"))


def markup_column():
    return safe_ratio(F.col("avg_submitted_charge"), F.col("avg_medicare_allowed_amount"))


def claim_anomalies(staged: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Staged rows whose payment or markup is more than k deviations from their (code, year) peers."""
    rows = staged.select(
        "provider_npi", "hcpcs_code", "claim_year", "avg_medicare_payment", markup_column().alias("markup")
    )
    keys = ["hcpcs_code", "claim_year"]
    peers = rows.groupBy(*keys).agg(
        exact_mean("avg_medicare_payment").alias("_pay_mean"),
        deviation(F.col("avg_medicare_payment").cast("double")).alias("_pay_sd"),
        (F.sum("markup") / F.count("markup")).alias("_mk_mean"),
        deviation(F.col("markup")).alias("_mk_sd"),
    )
    peers = broadcast_if_small(checkpoint(peers))
    scored = rows.join(peers, keys, "inner")
    pay_z = z_score(F.col("avg_medicare_payment"), F.col("_pay_mean"), F.col("_pay_sd"))
    mk_z = z_score(F.col("markup"), F.col("_mk_mean"), F.col("_mk_sd"))
    out = scored.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "avg_medicare_payment",
        "markup",
        pay_z.alias("payment_z"),
        mk_z.alias("markup_z"),
    ).select("*", beyond(F.col("payment_z"), k).alias("is_payment_outlier"), beyond(F.col("markup_z"), k).alias("is_markup_outlier"))
    return out.where(F.col("is_payment_outlier") | F.col("is_markup_outlier"))


def utilization_anomalies(stats: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Provider-years whose total services are more than k deviations from their specialty-year peers."""
    keys = ["provider_specialty", "claim_year"]
    peers = (
        stats.where(F.col("provider_specialty").isNotNull())
        .groupBy(*keys)
        .agg(
            (F.sum("total_services") / F.count("total_services")).alias("specialty_mean_services"),
            deviation(F.col("total_services").cast("double")).alias("specialty_stddev_services"),
        )
    )
    peers = checkpoint(peers)
    scored = stats.join(broadcast_if_small(peers), keys, "inner")
    z = z_score(F.col("total_services"), F.col("specialty_mean_services"), F.col("specialty_stddev_services"))
    return scored.select(
        "provider_npi",
        "provider_name",
        "provider_specialty",
        "provider_state",
        "claim_year",
        "total_services",
        "specialty_mean_services",
        "specialty_stddev_services",
        z.alias("services_z"),
    ).where(beyond(F.col("services_z"), k))


def top_procedures(staged: DataFrame, by: str, k: int = 20) -> DataFrame:
    """The k procedure codes first by ``by`` ('total_cost' or 'total_services') descending,
    ties by code; rank is the 1-based position. Planned as a distributed top-k."""
    totals = staged.groupBy("hcpcs_code").agg(
        exact_cost_sum(),
        F.sum("total_services").cast("bigint").alias("total_services"),
    )
    order = [F.col(by).desc_nulls_last(), F.col("hcpcs_code").asc()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    other = "total_services" if by == "total_cost" else "total_cost"
    return ranked.select("rank", "hcpcs_code", by, other)


def state_summary(staged: DataFrame) -> DataFrame:
    """Providers, services and cost per (provider_state, claim_year)."""
    agg = staged.groupBy("provider_state", "claim_year").agg(
        F.count_distinct("provider_npi").cast("bigint").alias("providers"),
        F.sum("total_services").cast("bigint").alias("total_services"),
        exact_cost_sum(),
    )
    return agg.select(
        "provider_state",
        "claim_year",
        "providers",
        "total_services",
        "total_cost",
        safe_ratio(F.col("total_cost"), F.col("total_services")).alias("cost_per_service"),
        safe_ratio(F.col("total_cost"), F.col("providers")).alias("cost_per_provider"),
    )


def decimal_log10_bucket(col: str):
    """floor(log10(x)) of a positive decimal, decided on its digits, not a float logarithm."""
    x = F.col(col)
    text = x.cast("string")
    whole = F.floor(x)
    frac = F.substring_index(text, ".", -1)
    leading_zeros = F.length(frac) - F.length(F.ltrim(frac, F.lit("0")))
    big = F.length(whole.cast("string")) - 1
    small = -(leading_zeros + 1)
    return F.when(whole >= 1, big).otherwise(small).cast("int")


def payment_log_histogram(staged: DataFrame, col: str = "avg_medicare_payment") -> DataFrame:
    """Counts of payments per power-of-ten bucket; payments <= 0 form their own bucket."""
    positive = F.col(col) > 0
    bucket = F.when(positive, decimal_log10_bucket(col))
    counted = staged.where(F.col(col).isNotNull()).groupBy(
        bucket.alias("bucket"), (~positive).alias("is_non_positive")
    ).agg(F.count(F.lit(1)).alias("rows_count"))
    return counted.select(
        "bucket",
        "is_non_positive",
        F.when(F.col("bucket").isNotNull(), F.pow(F.lit(10.0), F.col("bucket"))).alias("lower_bound"),
        F.when(F.col("bucket").isNotNull(), F.pow(F.lit(10.0), F.col("bucket") + 1)).alias("upper_bound"),
        "rows_count",
    )


def payment_variance(staged: DataFrame) -> DataFrame:
    """Row-level allowed amount minus payment, exact in cents."""
    return staged.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "avg_medicare_allowed_amount",
        "avg_medicare_payment",
        (F.col("avg_medicare_allowed_amount") - F.col("avg_medicare_payment")).cast("decimal(19,2)").alias("payment_variance"),
    )


CLAIM_KEY_COLUMNS = ["provider_npi", "provider_name", "provider_specialty", "provider_state", "hcpcs_code", "claim_year"]


def claim_surrogate_keys(staged: DataFrame) -> DataFrame:
    """Each staged row with claim_id, an MD5 of its length-prefixed key values."""
    return staged.select(*CLAIM_KEY_COLUMNS, surrogate_key(*CLAIM_KEY_COLUMNS).alias("claim_id"))


def provider_enrichment(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Staged rows with the provider reference's name, specialty and state.

    The reference has one row per NPI; a provider holding a large share of the
    claim rows is joined against a broadcast copy of its own row instead of
    being shuffled to a single task.
    """
    ref = providers.select(
        F.col("provider_npi").alias("_ref_npi"),
        F.col("provider_name").alias("ref_name"),
        F.col("provider_specialty").alias("ref_specialty"),
        F.col("provider_state").alias("ref_state"),
    )
    joined = skew_split_join(staged, ref, "provider_npi", "_ref_npi", "left")
    return joined.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "provider_specialty",
        "total_services",
        "avg_medicare_payment",
        "ref_name",
        "ref_specialty",
        "ref_state",
    )


def inpatient_state_totals(staged_a: DataFrame) -> DataFrame:
    """Part A per (provider_state, claim_year): hospitals, discharges and exact payment."""
    return staged_a.groupBy("provider_state", "claim_year").agg(
        F.count_distinct("provider_ccn").cast("bigint").alias("parta_hospitals"),
        F.sum("total_discharges").cast("bigint").alias("parta_discharges"),
        F.sum(F.col("total_discharges") * F.col("avg_medicare_payment")).cast("decimal(38,2)").alias("parta_payment"),
    )


def part_a_b_state_join(staged_b: DataFrame, staged_a: DataFrame) -> DataFrame:
    """Part B totals per state-year with the matching Part A totals (plain equality on state)."""
    b = staged_b.groupBy("provider_state", "claim_year").agg(
        F.count_distinct("provider_npi").cast("bigint").alias("partb_providers"),
        F.sum("total_services").cast("bigint").alias("partb_services"),
        exact_cost_sum(name="partb_payment"),
    )
    a = inpatient_state_totals(staged_a)
    return b.join(a, ["provider_state", "claim_year"], "left").select(
        "provider_state",
        "claim_year",
        "partb_providers",
        "partb_services",
        "partb_payment",
        "parta_hospitals",
        "parta_discharges",
        "parta_payment",
    )


def claims_joined(staged_b: DataFrame, providers: DataFrame, staged_a: DataFrame) -> DataFrame:
    """Part B rows with provider specialty, payment variance and same state-year inpatient measures."""
    a = inpatient_state_totals(staged_a).select(
        "provider_state",
        "claim_year",
        F.col("parta_hospitals").alias("state_hospitals"),
        F.col("parta_discharges").alias("state_discharges"),
        safe_ratio(F.col("parta_payment"), F.col("parta_discharges")).alias("state_inpatient_payment"),
    )
    a = checkpoint(a)
    ref = providers.select(F.col("provider_npi").alias("_ref_npi"), F.col("provider_specialty").alias("ref_specialty"))
    rows = skew_split_join(staged_b, ref, "provider_npi", "_ref_npi", "left")
    rows = rows.join(broadcast_if_small(a), ["provider_state", "claim_year"], "left")
    return rows.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "provider_state",
        "total_services",
        "avg_medicare_payment",
        (F.col("avg_medicare_allowed_amount") - F.col("avg_medicare_payment")).cast("decimal(19,2)").alias("payment_variance"),
        "ref_specialty",
        "state_hospitals",
        "state_discharges",
        "state_inpatient_payment",
    )


def approx_procedure_medians(staged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median payment per (code, year): rank error at most n / accuracy.

    A mergeable quantile sketch per group; with accuracy 1000 the rank error stays
    far inside 1% of the group, and groups under 1000 rows get the exact lower median.
    """
    return staged.groupBy("hcpcs_code", "claim_year").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.percentile_approx(F.col("avg_medicare_payment").cast("double"), 0.5, accuracy).alias("approx_median_payment"),
    )


def approx_provider_counts(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct providers per (code, year) with a HyperLogLog++ sketch (1% standard error)."""
    return staged.groupBy("hcpcs_code", "claim_year").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.approx_count_distinct("provider_npi", rsd).alias("approx_providers"),
    )


def provider_utilization(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Per NPI over all years: reference attributes, service-weighted payment, procedures and
    rank within specialty by total allowed amount."""
    agg = staged.groupBy("provider_npi").agg(
        F.sum("total_services").cast("bigint").alias("total_claims"),
        F.sum(F.col("total_services") * F.col("avg_medicare_allowed_amount")).cast("decimal(38,2)").alias("total_allowed_amount"),
        exact_cost_sum(name="_paid"),
        F.count_distinct("hcpcs_code").cast("bigint").alias("unique_procedures"),
    )
    ref = providers.select(
        "provider_npi",
        "provider_name",
        F.col("provider_specialty").alias("specialty"),
        F.col("provider_state").alias("state"),
    )
    joined = checkpoint(agg.join(ref, "provider_npi", "left"))
    ranked = ranks(joined, ["specialty"], "total_allowed_amount")
    return null_safe_join(joined, ranked, ["specialty", "total_allowed_amount"]).select(
        "provider_npi",
        "provider_name",
        "specialty",
        "state",
        "total_claims",
        "total_allowed_amount",
        safe_ratio(F.col("_paid"), F.col("total_claims")).alias("avg_payment_per_claim"),
        "unique_procedures",
        "rank_in_specialty",
    )


def provider_outliers(utilization: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Providers whose service-weighted payment is more than k deviations from their
    specialty's all-year mean, most extreme (largest z) first."""
    stats = (
        utilization.where(F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(
            (F.sum("avg_payment_per_claim") / F.count("avg_payment_per_claim")).alias("mean_payment"),
            deviation(F.col("avg_payment_per_claim")).alias("_sd"),
        )
    )
    stats = checkpoint(stats)
    joined = utilization.join(broadcast_if_small(stats), "specialty", "inner")
    z = z_score(F.col("avg_payment_per_claim"), F.col("mean_payment"), F.col("_sd"))
    out = joined.select(*utilization.columns, "mean_payment", z.alias("z_score")).where(beyond(F.col("z_score"), k))
    return out.orderBy(F.col("z_score").desc(), F.col("provider_npi").asc())


def procedure_price_trend(rollup: DataFrame) -> DataFrame:
    """Year-over-year change of each procedure's service-weighted mean payment.

    A window over one procedure code's years (a dozen rows at most per code, so
    a partition stays small however many claims the code has). The previous
    value is that of exactly the year before; a gap leaves it NULL.
    """
    w = Window.partitionBy("hcpcs_code").orderBy("claim_year")
    prev_year = F.lag("claim_year").over(w)
    prev = F.when(prev_year == F.col("claim_year") - 1, F.lag("weighted_avg_payment").over(w))
    with_prev = rollup.select("hcpcs_code", "claim_year", "providers", "total_services", "weighted_avg_payment", prev.alias("prev_weighted_avg_payment"))
    return with_prev.select(
        "*",
        F.when(
            F.col("prev_weighted_avg_payment") > 0,
            (F.col("weighted_avg_payment") - F.col("prev_weighted_avg_payment")) / F.col("prev_weighted_avg_payment"),
        ).alias("price_growth"),
    )


def payment_percentile_in_specialty(stats: DataFrame) -> DataFrame:
    """Where each provider-year's mean payment falls among its specialty-year peers, 0 to 1.

    percentile = (number of peers with a smaller mean) / (peers - 1); 0 for the
    cheapest, 1 for the most expensive, NULL for a NULL specialty or a group of
    one.
    """
    keys = ["provider_specialty", "claim_year"]
    peers = F.col("_total")
    pct = F.when(F.col("provider_specialty").isNotNull(), F.col("_before") / (peers - 1))
    return null_safe_join(stats, rows_before(stats, keys, "avg_payment"), [*keys, "avg_payment"]).select(
        "provider_npi",
        "provider_name",
        "provider_specialty",
        "provider_state",
        "claim_year",
        "avg_payment",
        peers.alias("peer_rows"),
        F.when(peers > 1, pct).alias("payment_percentile"),
    )
