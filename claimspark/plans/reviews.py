"""Review jobs: peer groups, hospital payments, spending growth, mistyped providers and the effect of re-extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import features, peers, repair, runs, training
from claimspark.operators.staging import stage_part_b
from claimspark.plans.staging import build_stg_claims_parta, part_b_mapping, provider_reference, staged_partb
from claimspark.session import checkpoint, read_table, store


def provider_specialty_history(spark: SparkSession, root: str) -> DataFrame:
    """Specialties and states each provider reported per year, with changes marked."""
    return peers.specialty_history(staged_partb(spark, root), read_table(spark, root, "provider_registry"))


def mart_hospital_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Hospital-years with their payment against national means for the same case mix; stored."""
    return store(peers.hospital_benchmarks(build_stg_claims_parta(spark, root)), "mart_hospital_benchmarks")


def spending_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each specialty's yearly payment change by volume, price, new and dropped procedures."""
    return peers.growth_drivers(staged_partb(spark, root))


def practice_specialty_match(spark: SparkSession, root: str) -> DataFrame:
    """The specialty each provider's billed procedures most resemble, to find wrong peer groups."""
    staged = staged_partb(spark, root)
    profiles = checkpoint(staged.groupBy("provider_npi", "hcpcs_code").agg(F.sum("total_services").alias("services")))
    specialty = F.nullif(F.col("provider_specialty"), F.lit("")).alias("specialty")
    providers = checkpoint(provider_reference(staged).select("provider_npi", specialty))
    return peers.practice_match(profiles, providers)


def _labels(spark: SparkSession, root: str, chosen: DataFrame) -> DataFrame:
    """Mean payment, z-score and outlier label of the feature mart built from the given runs."""
    staged = stage_part_b(runs.rows_of(read_table(spark, root, "partb_landed"), chosen), part_b_mapping(spark, root))
    stats = checkpoint(features.provider_statistics(staged))
    return features.labelled_mart(stats).select(*features.PROVIDER_KEYS, "avg_payment", "payment_z_score", "is_high_cost_outlier")


def mart_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Provider-years of the feature mart before and after each claim year's newest extract."""
    batches = read_table(spark, root, "extract_batches")
    new = _labels(spark, root, runs.chosen_runs(batches, "part_b"))
    old = _labels(spark, root, runs.runs_before(batches, "part_b"))
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))

    def version(name: str, is_new: bool):
        return F.max(F.when(F.col("_new") == is_new, F.col(name)))

    columns = [("avg_payment", "avg_payment"), ("payment_z_score", "z_score"), ("is_high_cost_outlier", "outlier")]
    found = both.groupBy(*features.PROVIDER_KEYS).agg(
        *[version(name, is_new).alias(f"{when}_{short}") for name, short in columns for when, is_new in (("old", False), ("new", True))]
    )
    was, now = F.col("old_outlier"), F.col("new_outlier")
    change = F.when(was.isNull(), "added").when(now.isNull(), "removed").when(~was & now, "flagged").when(was & ~now, "cleared").otherwise("same")
    return found.withColumn("change", change)


def overuse_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each provider's extra services per patient against peers, to rank reviews for over-billing."""
    return peers.overuse(staged_partb(spark, root))


def cost_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Examples for predicting payments from the year before, split by time; stored as a table."""
    return store(training.cost_examples(staged_partb(spark, root)), "cost_training_set", partition_by=["claim_year"])


def npi_repair(spark: SparkSession, root: str) -> DataFrame:
    """Invalid NPIs and the provider each most likely means.

    The staged claims with repaired NPIs are stored as ``stg_claims_partb_repaired``,
    in the columns of ``stg_claims_partb``.
    """
    staged = staged_partb(spark, root)
    repairs = store(repair.npi_repairs(staged), "npi_repair")
    store(repair.with_repaired_npis(staged, repairs), "stg_claims_partb_repaired", partition_by=["claim_year"])
    return repairs
