"""Models trained on the feature mart with Spark ML (distributed fitting and scoring).

Both models hold out the newest claim year: they are fitted on earlier years
and their accuracy is measured on the held-out year, the way they would be
used on next year's data.

* ``cost_prediction_model`` predicts a staged row's Medicare payment from its
  procedure's national payment level and its provider's features, both of
  earlier years (a linear model on logarithms, so effects are multiplicative).
* ``utilization_anomaly_model`` learns the high-cost outlier label from this
  year's volumes and procedures and last year's billing, giving a probability that a
  provider-year is out of line with peers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions.keys import surrogate_key
from claimspark.functions.ratios import deviation, z_score
from claimspark.operators import claims, features
from claimspark.operators.joins import broadcast_if_small, skew_split_join
from claimspark.plans.features import build_mart
from claimspark.plans.staging import build_stg_claims_partb
from claimspark.session import checkpoint, new_build_id, store, table_path

COST_FEATURES = [
    "log_procedure_payment",
    "is_new_procedure",
    "log_provider_payment",
    "log_provider_allowed",
    "is_new_provider",
    "log_row_services",
    "log_provider_services",
    "markup",
    "procedure_diversity",
    "is_drug",
]

ANOMALY_FEATURES = [
    "log_services",
    "log_beneficiaries",
    "procedure_diversity",
    "avg_services_per_procedure",
    "service_growth",
    "mix_distance",
    "is_new_provider",
    "markup",
    "log_cost_per_beneficiary",
    "log_allowed",
    "distance_from_peers",
    "payment_growth",
]


def _log1p(col: str):
    return F.log1p(F.greatest(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _split(df: DataFrame, year_col: str = "claim_year"):
    last = df.agg(F.max(year_col)).first()[0]
    return df.withColumn("split", F.when(F.col(year_col) == last, "test").otherwise("train")), last


def previous_year(mart: DataFrame, columns: list[str]) -> DataFrame:
    """(provider_npi, claim_year, previous): each NPI's mart features of the year before.

    Of an NPI's rows in one year, the one with the most services counts.
    """
    largest = F.struct("total_services", "provider_name", "provider_specialty", "provider_state")
    return mart.groupBy("provider_npi", (F.col("claim_year") + 1).alias("claim_year")).agg(F.max_by(F.struct(*columns), largest).alias("previous"))


def earlier_prices(staged: DataFrame) -> DataFrame:
    """(hcpcs_code, claim_year, earlier_payment): each code's mean payment over all years before, NULL for a new code."""
    years = claims.procedure_rollup(staged)
    earlier = Window.partitionBy("hcpcs_code").orderBy("claim_year").rowsBetween(Window.unboundedPreceding, -1)
    paid, services = F.sum(F.col("weighted_avg_payment") * F.col("total_services")).over(earlier), F.sum("total_services").over(earlier)
    return broadcast_if_small(checkpoint(years.select("hcpcs_code", "claim_year", (paid / services).alias("earlier_payment"))))


def cost_training_rows(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Staged rows with their procedure's earlier payments and their provider's features of the
    year before; label = payment.

    No feature uses payments of the row's own year, which hold the label. Rows
    without a history get zeros and a flag that says so.
    """
    before = earlier_prices(staged)
    rows = staged.select(
        surrogate_key("provider_npi", "claim_year").alias("_provider_key"),
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "total_services",
        "is_drug_indicator",
        F.col("avg_medicare_payment").cast("double").alias("payment"),
    )
    provider = previous_year(mart, ["avg_payment", "avg_allowed_amount", "total_services", "markup_ratio", "procedure_diversity"])
    provider = provider.select(surrogate_key("provider_npi", "claim_year").alias("_previous_key"), "previous")
    joined = skew_split_join(rows.join(before, ["hcpcs_code", "claim_year"], "left"), provider, "_provider_key", "_previous_key", "left")
    return joined.select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "payment",
        F.log1p(F.col("payment")).alias("label"),
        _log1p("earlier_payment").alias("log_procedure_payment"),
        F.col("earlier_payment").isNull().cast("double").alias("is_new_procedure"),
        _log1p("previous.avg_payment").alias("log_provider_payment"),
        _log1p("previous.avg_allowed_amount").alias("log_provider_allowed"),
        F.col("previous").isNull().cast("double").alias("is_new_provider"),
        _log1p("total_services").alias("log_row_services"),
        _log1p("previous.total_services").alias("log_provider_services"),
        F.coalesce(F.col("previous.markup_ratio"), F.lit(1.0)).alias("markup"),
        F.coalesce(F.col("previous.procedure_diversity").cast("double"), F.lit(0.0)).alias("procedure_diversity"),
        F.coalesce((F.col("is_drug_indicator") == "Y").cast("double"), F.lit(0.0)).alias("is_drug"),
    )


def cost_prediction(rows: DataFrame):
    """Fit on all but the newest year; return (scored rows, held-out RMSE, held-out R2)."""
    rows, _ = _split(rows)
    assembler = VectorAssembler(inputCols=COST_FEATURES, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)]).fit(
        rows.where(F.col("split") == "train")
    )
    scored = model.transform(rows).select(
        "provider_npi",
        "hcpcs_code",
        "claim_year",
        "split",
        F.col("payment").alias("actual_payment"),
        F.expm1("prediction").alias("predicted_payment"),
    ).withColumn("residual", F.col("actual_payment") - F.col("predicted_payment"))
    test = scored.where(F.col("split") == "test")
    rmse = RegressionEvaluator(labelCol="actual_payment", predictionCol="predicted_payment", metricName="rmse").evaluate(test)
    r2 = RegressionEvaluator(labelCol="actual_payment", predictionCol="predicted_payment", metricName="r2").evaluate(test)
    return scored, rmse, r2


def cost_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected payment per provider and procedure row; fitted on earlier years, scored on all.

    Stores the scored rows and a one-row metrics table (held-out RMSE and R2).
    """
    staged = build_stg_claims_partb(spark, root)
    mart = build_mart(spark, root, staged=staged)
    scored, rmse, r2 = cost_prediction(checkpoint(cost_training_rows(staged, mart)))
    store(spark.createDataFrame([(float(rmse), float(r2))], "holdout_rmse double, holdout_r2 double"), "cost_prediction_metrics")
    return store(scored, "cost_predictions")


def practice_mix(staged: DataFrame) -> DataFrame:
    """(_mix_key, mix_distance): how far each provider-year's choice of procedures lies from its peers'.

    Procedures count at their mean payment of earlier years; the distance is in
    deviations from the mean of the specialty and year.
    """
    priced = staged.join(earlier_prices(staged), ["hcpcs_code", "claim_year"], "left")
    mix = checkpoint(priced.groupBy(*features.PROVIDER_KEYS).agg(F.avg("earlier_payment").alias("mix")))
    peers = mix.groupBy(*features.PEER_KEYS).agg(F.avg("mix").alias("_mean"), deviation(F.col("mix")).alias("_deviation"))
    distance = F.abs(z_score(F.col("mix"), F.col("_mean"), F.col("_deviation")))
    return mix.join(peers, features.PEER_KEYS).select(surrogate_key(*features.PROVIDER_KEYS).alias("_mix_key"), distance.alias("mix_distance"))


def anomaly_training_rows(mart: DataFrame, staged: DataFrame) -> DataFrame:
    """Provider-years with this year's volumes and procedures and last year's billing; label = high-cost outlier.

    The label comes from this year's payments, so amounts are those of earlier years.
    """
    before = previous_year(mart, ["markup_ratio", "cost_per_beneficiary", "avg_allowed_amount", "payment_z_score", "yoy_payment_growth"])
    rows = mart.join(before, ["provider_npi", "claim_year"], "left").withColumn("_mix_key", surrogate_key(*features.PROVIDER_KEYS))
    rows = rows.join(practice_mix(staged), "_mix_key", "left")
    return rows.select(
        *features.PROVIDER_KEYS,
        F.col("is_high_cost_outlier").cast("double").alias("label"),
        _log1p("total_services").alias("log_services"),
        _log1p("total_beneficiaries").alias("log_beneficiaries"),
        F.col("procedure_diversity").cast("double").alias("procedure_diversity"),
        F.col("avg_services_per_procedure").cast("double").alias("avg_services_per_procedure"),
        F.coalesce(F.col("yoy_service_growth"), F.lit(0.0)).alias("service_growth"),
        F.coalesce("mix_distance", F.lit(0.0)).alias("mix_distance"),
        F.col("previous").isNull().cast("double").alias("is_new_provider"),
        F.coalesce(F.col("previous.markup_ratio"), F.lit(1.0)).alias("markup"),
        _log1p("previous.cost_per_beneficiary").alias("log_cost_per_beneficiary"),
        _log1p("previous.avg_allowed_amount").alias("log_allowed"),
        F.coalesce(F.abs("previous.payment_z_score"), F.lit(0.0)).alias("distance_from_peers"),
        F.coalesce(F.col("previous.yoy_payment_growth"), F.lit(0.0)).alias("payment_growth"),
    )


def stored_model(spark: SparkSession, model: PipelineModel, name: str) -> PipelineModel:
    """Write a fitted model as a new build of ``name`` and return the stored copy.

    A fitted classifier keeps a summary of its training that refers to the session,
    which tasks can't always receive. The stored copy has none.
    """
    path = f"{table_path(spark, name)}/build={new_build_id()}"
    model.save(path)
    return PipelineModel.load(path)


def utilization_anomaly(rows: DataFrame):
    """Fit a logistic model of the outlier label on earlier years; return (scored rows, held-out AUC)."""
    rows, _ = _split(rows)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ANOMALY_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    fitted = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = stored_model(rows.sparkSession, fitted, "utilization_anomaly_model").transform(rows)
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(test)
    out = scored.select(
        *features.PROVIDER_KEYS,
        "split",
        (F.col("label") == 1.0).alias("is_high_cost_outlier"),
        F.element_at(vector_to_array("probability"), 2).alias("outlier_probability"),
        (F.col("prediction") == 1.0).alias("predicted_outlier"),
    )
    return out, auc


def utilization_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Outlier probability per provider-year from a model trained on the feature mart's label."""
    staged = build_stg_claims_partb(spark, root)
    mart = build_mart(spark, root, staged=staged)
    scored, auc = utilization_anomaly(checkpoint(anomaly_training_rows(mart, staged)))
    store(spark.createDataFrame([(float(auc),)], "holdout_auc double"), "utilization_anomaly_metrics")
    return store(scored, "utilization_anomaly_scores")
