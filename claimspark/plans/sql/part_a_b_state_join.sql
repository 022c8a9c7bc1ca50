-- uses: stg_claims_partb, part_a_state_totals
WITH b AS (
    SELECT provider_state, claim_year,
           CAST(count(DISTINCT provider_npi) AS BIGINT) AS partb_providers,
           CAST(sum(total_services) AS BIGINT) AS partb_services,
           CAST(sum(total_services * avg_medicare_payment) AS DECIMAL(38, 2)) AS partb_payment
    FROM stg_claims_partb GROUP BY provider_state, claim_year
)
SELECT b.*, a.parta_hospitals, a.parta_discharges, a.parta_payment
FROM b LEFT JOIN part_a_state_totals a ON b.provider_state = a.provider_state AND b.claim_year = a.claim_year
