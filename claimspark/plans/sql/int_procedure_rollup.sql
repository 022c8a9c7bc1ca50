-- uses: stg_claims_partb
-- Per procedure code and year.
SELECT hcpcs_code, claim_year,
       CAST(count(DISTINCT provider_npi) AS BIGINT) AS providers,
       CAST(count(*) AS BIGINT) AS rows_count,
       CAST(sum(total_services) AS BIGINT) AS total_services,
       CAST(sum(total_services * avg_medicare_payment) AS DECIMAL(38, 2)) AS total_payment,
       CAST(sum(total_services * avg_medicare_payment) AS DOUBLE) / CAST(sum(total_services) AS DOUBLE) AS weighted_avg_payment
FROM stg_claims_partb
GROUP BY hcpcs_code, claim_year
