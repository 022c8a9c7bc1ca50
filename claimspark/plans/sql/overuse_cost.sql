-- uses: stg_claims_partb
-- Cost of services beyond what peers give the same number of patients.
WITH g AS (
    SELECT provider_npi, provider_specialty, claim_year, hcpcs_code,
           sum(total_services) AS s, sum(total_beneficiaries) AS b, sum(total_services * avg_medicare_payment) AS t
    FROM stg_claims_partb WHERE total_beneficiaries > 0 AND provider_specialty IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT g.*, (SELECT CAST(sum(p.s) AS DOUBLE) / sum(p.b) FROM g p
                 WHERE p.provider_specialty = g.provider_specialty AND p.claim_year = g.claim_year AND p.hcpcs_code = g.hcpcs_code
                   AND p.provider_npi <> g.provider_npi) AS rate
    FROM g
)
SELECT provider_npi, provider_specialty, claim_year,
       CAST(coalesce(sum(s) FILTER (WHERE rate IS NOT NULL), 0) AS BIGINT) AS services,
       coalesce(sum(CAST(b AS DOUBLE) * rate), 0) AS expected_services,
       coalesce(sum((CAST(s AS DOUBLE) - CAST(b AS DOUBLE) * rate) * CAST(t AS DOUBLE) / CAST(s AS DOUBLE)), 0) AS excess_payment,
       CAST(coalesce(sum(t) FILTER (WHERE rate IS NOT NULL), 0) AS DECIMAL(38, 2)) AS compared_payment,
       CAST(sum(t) AS DECIMAL(38, 2)) AS total_payment
FROM r GROUP BY provider_npi, provider_specialty, claim_year
