-- uses: stg_claims_partb
SELECT provider_npi, hcpcs_code, claim_year, avg_medicare_allowed_amount, avg_medicare_payment,
       CAST(avg_medicare_allowed_amount - avg_medicare_payment AS DECIMAL(19, 2)) AS payment_variance
FROM stg_claims_partb
