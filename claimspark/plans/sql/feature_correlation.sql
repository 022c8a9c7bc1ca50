-- uses: mart_ml_features
-- Pearson correlation of each feature pair over rows where both are present.
SELECT feature_a, feature_b, CAST(pairs AS BIGINT) AS pairs, correlation FROM (
    SELECT 'total_services' AS feature_a, 'total_beneficiaries' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND total_beneficiaries IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND total_beneficiaries IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(total_services) FILTER (WHERE total_beneficiaries IS NOT NULL)
                 AND min(total_beneficiaries) FILTER (WHERE total_services IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(total_beneficiaries AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'procedure_diversity' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND procedure_diversity IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND procedure_diversity IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE procedure_diversity IS NOT NULL) < max(total_services) FILTER (WHERE procedure_diversity IS NOT NULL)
                 AND min(procedure_diversity) FILTER (WHERE total_services IS NOT NULL) < max(procedure_diversity) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(procedure_diversity AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'avg_payment' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND avg_payment IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND avg_payment IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE avg_payment IS NOT NULL) < max(total_services) FILTER (WHERE avg_payment IS NOT NULL)
                 AND min(avg_payment) FILTER (WHERE total_services IS NOT NULL) < max(avg_payment) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(avg_payment AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'avg_allowed_amount' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND avg_allowed_amount IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND avg_allowed_amount IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(total_services) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                 AND min(avg_allowed_amount) FILTER (WHERE total_services IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(avg_allowed_amount AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'markup_ratio' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND markup_ratio IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND markup_ratio IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE markup_ratio IS NOT NULL) < max(total_services) FILTER (WHERE markup_ratio IS NOT NULL)
                 AND min(markup_ratio) FILTER (WHERE total_services IS NOT NULL) < max(markup_ratio) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(markup_ratio AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(total_services) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE total_services IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE payment_z_score IS NOT NULL) < max(total_services) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE total_services IS NOT NULL) < max(payment_z_score) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(total_services) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE total_services IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_services' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE total_services IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_services IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(total_services) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(total_services) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE total_services IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE total_services IS NOT NULL)
                THEN corr(CAST(total_services AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'procedure_diversity' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND procedure_diversity IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND procedure_diversity IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE procedure_diversity IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE procedure_diversity IS NOT NULL)
                 AND min(procedure_diversity) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(procedure_diversity) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(procedure_diversity AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'avg_payment' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND avg_payment IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND avg_payment IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE avg_payment IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE avg_payment IS NOT NULL)
                 AND min(avg_payment) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(avg_payment) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(avg_payment AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'avg_allowed_amount' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND avg_allowed_amount IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND avg_allowed_amount IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                 AND min(avg_allowed_amount) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(avg_allowed_amount AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'markup_ratio' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND markup_ratio IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND markup_ratio IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE markup_ratio IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE markup_ratio IS NOT NULL)
                 AND min(markup_ratio) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(markup_ratio) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(markup_ratio AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE payment_z_score IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(payment_z_score) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'total_beneficiaries' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE total_beneficiaries IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(total_beneficiaries) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(total_beneficiaries) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE total_beneficiaries IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE total_beneficiaries IS NOT NULL)
                THEN corr(CAST(total_beneficiaries AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'avg_payment' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND avg_payment IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND avg_payment IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE avg_payment IS NOT NULL) < max(procedure_diversity) FILTER (WHERE avg_payment IS NOT NULL)
                 AND min(avg_payment) FILTER (WHERE procedure_diversity IS NOT NULL) < max(avg_payment) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(avg_payment AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'avg_allowed_amount' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND avg_allowed_amount IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND avg_allowed_amount IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(procedure_diversity) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                 AND min(avg_allowed_amount) FILTER (WHERE procedure_diversity IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(avg_allowed_amount AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'markup_ratio' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND markup_ratio IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND markup_ratio IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE markup_ratio IS NOT NULL) < max(procedure_diversity) FILTER (WHERE markup_ratio IS NOT NULL)
                 AND min(markup_ratio) FILTER (WHERE procedure_diversity IS NOT NULL) < max(markup_ratio) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(markup_ratio AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(procedure_diversity) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE procedure_diversity IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE payment_z_score IS NOT NULL) < max(procedure_diversity) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE procedure_diversity IS NOT NULL) < max(payment_z_score) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(procedure_diversity) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE procedure_diversity IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'procedure_diversity' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE procedure_diversity IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(procedure_diversity) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(procedure_diversity) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE procedure_diversity IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE procedure_diversity IS NOT NULL)
                THEN corr(CAST(procedure_diversity AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'avg_allowed_amount' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND avg_allowed_amount IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND avg_allowed_amount IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(avg_payment) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                 AND min(avg_allowed_amount) FILTER (WHERE avg_payment IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(avg_allowed_amount AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'markup_ratio' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND markup_ratio IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND markup_ratio IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE markup_ratio IS NOT NULL) < max(avg_payment) FILTER (WHERE markup_ratio IS NOT NULL)
                 AND min(markup_ratio) FILTER (WHERE avg_payment IS NOT NULL) < max(markup_ratio) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(markup_ratio AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(avg_payment) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE avg_payment IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE payment_z_score IS NOT NULL) < max(avg_payment) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE avg_payment IS NOT NULL) < max(payment_z_score) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(avg_payment) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE avg_payment IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_payment' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE avg_payment IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_payment IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(avg_payment) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(avg_payment) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE avg_payment IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE avg_payment IS NOT NULL)
                THEN corr(CAST(avg_payment AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_allowed_amount' AS feature_a, 'markup_ratio' AS feature_b,
           count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND markup_ratio IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND markup_ratio IS NOT NULL) >= 2
                 AND min(avg_allowed_amount) FILTER (WHERE markup_ratio IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE markup_ratio IS NOT NULL)
                 AND min(markup_ratio) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(markup_ratio) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                THEN corr(CAST(avg_allowed_amount AS DOUBLE), CAST(markup_ratio AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_allowed_amount' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(avg_allowed_amount) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                THEN corr(CAST(avg_allowed_amount AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_allowed_amount' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(avg_allowed_amount) FILTER (WHERE payment_z_score IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(payment_z_score) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                THEN corr(CAST(avg_allowed_amount AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_allowed_amount' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(avg_allowed_amount) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                THEN corr(CAST(avg_allowed_amount AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'avg_allowed_amount' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE avg_allowed_amount IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(avg_allowed_amount) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(avg_allowed_amount) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE avg_allowed_amount IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE avg_allowed_amount IS NOT NULL)
                THEN corr(CAST(avg_allowed_amount AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'markup_ratio' AS feature_a, 'cost_per_beneficiary' AS feature_b,
           count(*) FILTER (WHERE markup_ratio IS NOT NULL AND cost_per_beneficiary IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE markup_ratio IS NOT NULL AND cost_per_beneficiary IS NOT NULL) >= 2
                 AND min(markup_ratio) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(markup_ratio) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                 AND min(cost_per_beneficiary) FILTER (WHERE markup_ratio IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE markup_ratio IS NOT NULL)
                THEN corr(CAST(markup_ratio AS DOUBLE), CAST(cost_per_beneficiary AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'markup_ratio' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE markup_ratio IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE markup_ratio IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(markup_ratio) FILTER (WHERE payment_z_score IS NOT NULL) < max(markup_ratio) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE markup_ratio IS NOT NULL) < max(payment_z_score) FILTER (WHERE markup_ratio IS NOT NULL)
                THEN corr(CAST(markup_ratio AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'markup_ratio' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE markup_ratio IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE markup_ratio IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(markup_ratio) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(markup_ratio) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE markup_ratio IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE markup_ratio IS NOT NULL)
                THEN corr(CAST(markup_ratio AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'markup_ratio' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE markup_ratio IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE markup_ratio IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(markup_ratio) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(markup_ratio) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE markup_ratio IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE markup_ratio IS NOT NULL)
                THEN corr(CAST(markup_ratio AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'cost_per_beneficiary' AS feature_a, 'payment_z_score' AS feature_b,
           count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND payment_z_score IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND payment_z_score IS NOT NULL) >= 2
                 AND min(cost_per_beneficiary) FILTER (WHERE payment_z_score IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE payment_z_score IS NOT NULL)
                 AND min(payment_z_score) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(payment_z_score) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                THEN corr(CAST(cost_per_beneficiary AS DOUBLE), CAST(payment_z_score AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'cost_per_beneficiary' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(cost_per_beneficiary) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                THEN corr(CAST(cost_per_beneficiary AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'cost_per_beneficiary' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE cost_per_beneficiary IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(cost_per_beneficiary) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(cost_per_beneficiary) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE cost_per_beneficiary IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE cost_per_beneficiary IS NOT NULL)
                THEN corr(CAST(cost_per_beneficiary AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'payment_z_score' AS feature_a, 'yoy_service_growth' AS feature_b,
           count(*) FILTER (WHERE payment_z_score IS NOT NULL AND yoy_service_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE payment_z_score IS NOT NULL AND yoy_service_growth IS NOT NULL) >= 2
                 AND min(payment_z_score) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(payment_z_score) FILTER (WHERE yoy_service_growth IS NOT NULL)
                 AND min(yoy_service_growth) FILTER (WHERE payment_z_score IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE payment_z_score IS NOT NULL)
                THEN corr(CAST(payment_z_score AS DOUBLE), CAST(yoy_service_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'payment_z_score' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE payment_z_score IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE payment_z_score IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(payment_z_score) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(payment_z_score) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE payment_z_score IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE payment_z_score IS NOT NULL)
                THEN corr(CAST(payment_z_score AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
    UNION ALL
    SELECT 'yoy_service_growth' AS feature_a, 'yoy_payment_growth' AS feature_b,
           count(*) FILTER (WHERE yoy_service_growth IS NOT NULL AND yoy_payment_growth IS NOT NULL) AS pairs,
           CASE WHEN count(*) FILTER (WHERE yoy_service_growth IS NOT NULL AND yoy_payment_growth IS NOT NULL) >= 2
                 AND min(yoy_service_growth) FILTER (WHERE yoy_payment_growth IS NOT NULL) < max(yoy_service_growth) FILTER (WHERE yoy_payment_growth IS NOT NULL)
                 AND min(yoy_payment_growth) FILTER (WHERE yoy_service_growth IS NOT NULL) < max(yoy_payment_growth) FILTER (WHERE yoy_service_growth IS NOT NULL)
                THEN corr(CAST(yoy_service_growth AS DOUBLE), CAST(yoy_payment_growth AS DOUBLE)) END AS correlation
    FROM mart_ml_features
)
