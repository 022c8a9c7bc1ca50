-- uses: stg_claims_partb
-- National and state payment benchmarks per procedure code and year.
WITH levels AS (
    SELECT hcpcs_code, claim_year, CAST(NULL AS VARCHAR) AS provider_state, 'national' AS level,
           CAST(avg_medicare_payment AS DOUBLE) AS payment
    FROM stg_claims_partb
    UNION ALL
    SELECT hcpcs_code, claim_year, provider_state, 'state' AS level, CAST(avg_medicare_payment AS DOUBLE) AS payment
    FROM stg_claims_partb
)
SELECT hcpcs_code, claim_year, provider_state, level,
       CAST(count(*) AS BIGINT) AS rows_count,
       sum(payment) / count(payment) AS mean_payment,
       quantile_cont(payment, 0.5) AS median_payment,
       stddev_samp(payment) AS stddev_payment
FROM levels
GROUP BY hcpcs_code, claim_year, provider_state, level
