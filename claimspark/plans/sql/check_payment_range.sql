-- uses: stg_claims_partb
SELECT provider_npi, hcpcs_code, claim_year, avg_medicare_payment
FROM stg_claims_partb
WHERE avg_medicare_payment < 0.01 OR avg_medicare_payment > 50000.00
