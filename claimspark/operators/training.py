"""Training examples whose features are known before the year they predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.session import checkpoint


def cost_examples(staged: DataFrame) -> DataFrame:
    """Mean payment per provider, procedure and year, beside what the year before tells about it.

    The newest year is for testing. Each feature comes from rows of the year before
    only, and is NULL where there are none.
    """
    sums = checkpoint(
        staged.groupBy("provider_npi", "hcpcs_code", "claim_year").agg(
            F.sum("total_services").alias("services"), F.sum(F.col("total_services") * F.col("avg_medicare_payment")).cast("decimal(38,2)").alias("paid")
        )
    )
    codes = sums.groupBy("hcpcs_code", "claim_year").agg(F.sum("services").alias("_services"), F.sum("paid").cast("decimal(38,2)").alias("_paid"))
    at_means = F.sum(F.col("services") * (F.col("_paid").cast("double") / F.col("_services")))
    providers = sums.join(codes, ["hcpcs_code", "claim_year"]).groupBy("provider_npi", "claim_year").agg(
        F.sum("services").cast("bigint").alias("provider_services"), F.when(at_means != 0, F.sum("paid").cast("double") / at_means).alias("price_level")
    )
    later = (F.col("claim_year") + 1).alias("claim_year")
    codes = codes.select("hcpcs_code", later, "_services", "_paid")
    providers = providers.select("provider_npi", later, "provider_services", "price_level")

    # The same provider and code a year earlier: one row, found without joining the sums to themselves.
    before = Window.partitionBy("provider_npi", "hcpcs_code").orderBy("claim_year").rangeBetween(-1, -1)
    own = sums.select("*", F.max("services").over(before).alias("_own_services"), F.max("paid").over(before).alias("_own_paid"))
    joined = own.join(codes, ["hcpcs_code", "claim_year"], "left").join(providers, ["provider_npi", "claim_year"], "left")
    others = F.col("_services") - F.coalesce("_own_services", F.lit(0))
    newest = sums.agg(F.max("claim_year")).first()[0]
    return joined.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        (F.col("paid").cast("double") / F.col("services")).alias("payment"),
        (F.col("_own_paid").cast("double") / F.col("_own_services")).alias("own_payment"),
        F.when(others > 0, (F.col("_paid") - F.coalesce("_own_paid", F.lit(0))).cast("double") / others).alias("code_payment"),
        "provider_services",
        "price_level",
        F.when(F.col("claim_year") == newest, "test").otherwise("train").alias("split"),
    )
