-- uses: stg_claims_partb, stg_providers
WITH agg AS (
    SELECT provider_npi,
           CAST(sum(total_services) AS BIGINT) AS total_claims,
           CAST(sum(total_services * avg_medicare_allowed_amount) AS DECIMAL(38, 2)) AS total_allowed_amount,
           CAST(sum(total_services * avg_medicare_payment) AS DOUBLE) / CAST(sum(total_services) AS DOUBLE) AS avg_payment_per_claim,
           CAST(count(DISTINCT hcpcs_code) AS BIGINT) AS unique_procedures
    FROM stg_claims_partb GROUP BY provider_npi
)
SELECT a.provider_npi, p.provider_name, p.provider_specialty AS specialty, p.provider_state AS state,
       a.total_claims, a.total_allowed_amount, a.avg_payment_per_claim, a.unique_procedures,
       CAST(rank() OVER (PARTITION BY p.provider_specialty ORDER BY a.total_allowed_amount DESC NULLS LAST) AS INTEGER) AS rank_in_specialty
FROM agg a LEFT JOIN stg_providers p ON a.provider_npi = p.provider_npi
