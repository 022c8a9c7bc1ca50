-- uses: mart_ml_features
-- Population stability index of each feature between neighbouring claim years, over deciles of the earlier one.
WITH long AS (
    SELECT feature, claim_year, round(value, 6) AS value
    FROM (SELECT claim_year, CAST(total_services AS DOUBLE) AS total_services, CAST(total_beneficiaries AS DOUBLE) AS total_beneficiaries,
                 CAST(procedure_diversity AS DOUBLE) AS procedure_diversity, avg_payment, avg_allowed_amount, markup_ratio,
                 cost_per_beneficiary, payment_z_score, yoy_service_growth, yoy_payment_growth
          FROM mart_ml_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (total_services, total_beneficiaries, procedure_diversity, avg_payment, avg_allowed_amount,
                                                 markup_ratio, cost_per_beneficiary, payment_z_score, yoy_service_growth, yoy_payment_growth))
),
years AS (
    SELECT feature, claim_year, count(*) AS n_rows, count(value) AS n_values FROM long GROUP BY ALL
),
sorted AS (
    SELECT *, row_number() OVER (PARTITION BY feature, claim_year ORDER BY value) AS place FROM long WHERE value IS NOT NULL
),
edges AS (
    SELECT feature, claim_year, list(DISTINCT value) AS edges
    FROM sorted JOIN years USING (feature, claim_year)
    WHERE place IN (SELECT (i * n_values + 9) // 10 FROM range(1, 10) t(i))
    GROUP BY ALL
),
bins AS (
    SELECT e.feature, e.claim_year + 1 AS claim_year,
           CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(edges, lambda x: x < value)) END AS bin,
           count(*) FILTER (WHERE l.claim_year = e.claim_year) AS before_rows,
           count(*) FILTER (WHERE l.claim_year > e.claim_year) AS after_rows
    FROM edges e JOIN long l ON l.feature = e.feature AND l.claim_year IN (e.claim_year, e.claim_year + 1)
    GROUP BY ALL
),
shares AS (
    SELECT b.feature, b.claim_year, greatest(before_rows / p.n_rows, 0.0001) AS p, greatest(after_rows / q.n_rows, 0.0001) AS q,
           1 - q.n_values / q.n_rows AS null_share
    FROM bins b JOIN years q ON q.feature = b.feature AND q.claim_year = b.claim_year AND q.n_values > 0
                JOIN years p ON p.feature = b.feature AND p.claim_year = b.claim_year - 1
)
SELECT feature, claim_year, sum((q - p) * ln(q / p)) AS psi, any_value(null_share) AS null_share
FROM shares GROUP BY feature, claim_year
