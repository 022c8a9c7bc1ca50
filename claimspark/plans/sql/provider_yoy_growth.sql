-- uses: stg_claims_partb
-- Year-over-year growth per NPI and year.
WITH npi_year AS (
    SELECT provider_npi, claim_year,
           sum(total_services) AS services,
           CAST(sum(avg_medicare_payment) AS DOUBLE) / count(avg_medicare_payment) AS payment
    FROM stg_claims_partb
    GROUP BY provider_npi, claim_year
)
SELECT
    c.provider_npi, c.claim_year,
    CAST(c.services AS BIGINT) AS curr_total_services,
    CAST(p.services AS BIGINT) AS prev_total_services,
    c.payment AS curr_avg_payment,
    p.payment AS prev_avg_payment,
    CASE WHEN p.services > 0 THEN (CAST(c.services AS DOUBLE) - CAST(p.services AS DOUBLE)) / CAST(p.services AS DOUBLE) END AS yoy_service_growth,
    CASE WHEN p.payment > 0 THEN (c.payment - p.payment) / p.payment END AS yoy_payment_growth
FROM npi_year c
LEFT JOIN npi_year p ON c.provider_npi = p.provider_npi AND c.claim_year = p.claim_year + 1
