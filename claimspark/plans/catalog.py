"""Catalog of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from claimspark.plans import features, ingest, loads, marts, models, profiles, quality, reviews, run_dates, staging
from claimspark.streaming import landed

JOBS = {
    fn.__name__: fn
    for fn in [
        staging.stg_claims_partb,
        staging.stg_claims_partb_rejects,
        staging.stg_claims_parta,
        staging.stg_providers,
        features.provider_stats,
        features.specialty_benchmarks,
        features.provider_yoy_growth,
        features.mart_ml_features,
        features.ml_features_extended,
        marts.int_procedure_rollup,
        marts.mart_procedure_benchmarks,
        marts.claim_anomalies,
        marts.utilization_anomalies,
        marts.top_procedures_by_cost,
        marts.top_procedures_by_volume,
        marts.state_summary,
        marts.payment_log_histogram,
        marts.payment_variance,
        marts.claim_surrogate_keys,
        marts.provider_enrichment,
        marts.int_claims_joined,
        marts.part_a_b_state_join,
        marts.approx_procedure_medians,
        marts.approx_provider_counts,
        marts.mart_provider_utilization,
        marts.provider_outliers,
        marts.rank_in_specialty,
        marts.years_active,
        marts.procedure_price_trend,
        marts.payment_percentile_in_specialty,
        quality.check_row_count,
        quality.check_not_null,
        quality.check_unique,
        quality.check_accepted_values,
        quality.check_valid_npi,
        quality.check_payment_range,
        quality.check_freshness,
        quality.quality_report,
        ingest.paged_api_scan,
        ingest.api_fetch_audit,
        ingest.json_pages_scan,
        ingest.csv_scan,
        ingest.union_batches,
        ingest.missing_required_columns,
        ingest.unexpected_columns,
        ingest.schema_validation_report,
        ingest.schema_snapshots,
        ingest.schema_drift,
        ingest.conform_to_schema,
        ingest.type_conformance,
        ingest.part_b_api_ingest,
        ingest.part_a_api_ingest,
        ingest.csv_extract_ingest,
        ingest.partitioned_landing,
        loads.extract_run_status,
        loads.landed_year_backfill,
        loads.raw_append_load,
        loads.extract_revision_diff,
        loads.mart_incremental_refresh,
        loads.claims_daily_refresh,
        landed.landed_stream_ingest,
        landed.stream_batch_validation,
        profiles.table_profile,
        profiles.feature_correlation,
        profiles.feature_drift,
        reviews.provider_specialty_history,
        reviews.mart_hospital_benchmarks,
        reviews.spending_growth_drivers,
        reviews.practice_specialty_match,
        reviews.mart_revision_impact,
        reviews.overuse_cost,
        reviews.cost_training_set,
        reviews.npi_repair,
        run_dates.run_date_backfill,
        run_dates.daily_pull_mart,
        models.cost_prediction_model,
        models.utilization_anomaly_model,
    ]
}
