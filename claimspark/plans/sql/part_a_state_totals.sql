-- uses: stg_claims_parta
SELECT provider_state, claim_year,
       CAST(count(DISTINCT provider_ccn) AS BIGINT) AS parta_hospitals,
       CAST(sum(total_discharges) AS BIGINT) AS parta_discharges,
       CAST(sum(total_discharges * avg_medicare_payment) AS DECIMAL(38, 2)) AS parta_payment
FROM stg_claims_parta GROUP BY provider_state, claim_year
