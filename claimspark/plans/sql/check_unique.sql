-- uses: stg_claims_partb
SELECT provider_npi, hcpcs_code, claim_year, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_claims_partb GROUP BY provider_npi, hcpcs_code, claim_year HAVING count(*) > 1
