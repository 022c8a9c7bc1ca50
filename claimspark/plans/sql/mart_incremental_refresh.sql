-- uses: mart_ml_features, chosen_runs
SELECT * FROM mart_ml_features
WHERE claim_year IN (
    SELECT claim_year FROM chosen_runs WHERE dataset = 'part_b' AND success_logged_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
    UNION SELECT claim_year + 1 FROM chosen_runs WHERE dataset = 'part_b' AND success_logged_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
