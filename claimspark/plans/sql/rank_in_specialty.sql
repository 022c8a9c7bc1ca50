-- uses: stg_claims_partb
WITH t AS (
    SELECT provider_npi, provider_name, provider_specialty, provider_state, claim_year,
           CAST(sum(total_services * avg_medicare_allowed_amount) AS DECIMAL(38, 2)) AS total_allowed_amount
    FROM stg_claims_partb GROUP BY provider_npi, provider_name, provider_specialty, provider_state, claim_year
)
SELECT *, CASE WHEN provider_specialty IS NOT NULL THEN CAST(rank() OVER (
              PARTITION BY provider_specialty, claim_year ORDER BY total_allowed_amount DESC NULLS LAST) AS INTEGER) END AS rank_in_specialty
FROM t
