-- uses: stg_claims_partb
-- Providers, services and cost per state and year.
WITH agg AS (
    SELECT provider_state, claim_year,
           CAST(count(DISTINCT provider_npi) AS BIGINT) AS providers,
           CAST(sum(total_services) AS BIGINT) AS total_services,
           CAST(sum(total_services * avg_medicare_payment) AS DECIMAL(38, 2)) AS total_cost
    FROM stg_claims_partb GROUP BY provider_state, claim_year
)
SELECT *, CAST(total_cost AS DOUBLE) / CAST(total_services AS DOUBLE) AS cost_per_service,
       CAST(total_cost AS DOUBLE) / CAST(providers AS DOUBLE) AS cost_per_provider
FROM agg
