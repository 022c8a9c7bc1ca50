-- uses: stg_claims_partb
-- One row per NPI with the attributes of its latest row.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY provider_npi
               ORDER BY claim_year DESC NULLS LAST, provider_name DESC NULLS LAST, provider_specialty DESC NULLS LAST,
                        provider_state DESC NULLS LAST, provider_city DESC NULLS LAST
           ) AS rn,
           min(claim_year) OVER (PARTITION BY provider_npi) AS first_year,
           count(DISTINCT claim_year) OVER (PARTITION BY provider_npi) AS years_seen
    FROM stg_claims_partb
)
SELECT provider_npi, provider_name, provider_specialty, provider_state, provider_city,
       claim_year AS latest_year, first_year, CAST(years_seen AS BIGINT) AS years_seen
FROM ranked
WHERE rn = 1
