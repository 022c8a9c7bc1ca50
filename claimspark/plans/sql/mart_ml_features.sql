-- uses: provider_stats, specialty_benchmarks, provider_yoy_growth
-- The feature mart: provider rows with peers, z-score, growth and the outlier label.
SELECT
    ps.provider_npi, ps.provider_name, ps.provider_specialty, ps.provider_state, ps.claim_year,
    ps.procedure_diversity, ps.total_services, ps.total_beneficiaries, ps.avg_services_per_procedure,
    ps.avg_payment, ps.stddev_payment, ps.min_payment, ps.max_payment, ps.avg_allowed_amount,
    ps.markup_ratio, ps.cost_per_beneficiary,
    sb.specialty_avg_payment, sb.specialty_median_payment,
    CASE WHEN sb.specialty_stddev_payment > 0
         THEN (ps.avg_payment - sb.specialty_avg_payment) / sb.specialty_stddev_payment END AS payment_z_score,
    y.yoy_service_growth, y.yoy_payment_growth,
    coalesce(abs(CASE WHEN sb.specialty_stddev_payment > 0
                      THEN (ps.avg_payment - sb.specialty_avg_payment) / sb.specialty_stddev_payment END) > 2, false) AS is_high_cost_outlier,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS dbt_updated_at
FROM provider_stats ps
LEFT JOIN specialty_benchmarks sb
       ON ps.provider_specialty = sb.provider_specialty AND ps.claim_year = sb.claim_year
LEFT JOIN provider_yoy_growth y
       ON ps.provider_npi = y.provider_npi AND ps.claim_year = y.claim_year
