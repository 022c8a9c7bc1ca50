-- uses: stg_claims_partb
WITH y AS (SELECT DISTINCT provider_npi, claim_year FROM stg_claims_partb)
SELECT provider_npi, claim_year,
       CAST(row_number() OVER (PARTITION BY provider_npi ORDER BY claim_year) AS INTEGER) AS years_active,
       CAST(min(claim_year) OVER (PARTITION BY provider_npi) AS INTEGER) AS first_year
FROM y
