-- uses: stg_claims_partb, stg_providers, part_a_state_totals
SELECT s.provider_npi, s.hcpcs_code, s.claim_year, s.provider_state, s.total_services, s.avg_medicare_payment,
       CAST(s.avg_medicare_allowed_amount - s.avg_medicare_payment AS DECIMAL(19, 2)) AS payment_variance,
       p.provider_specialty AS ref_specialty,
       a.parta_hospitals AS state_hospitals, a.parta_discharges AS state_discharges,
       CASE WHEN a.parta_discharges > 0 THEN CAST(a.parta_payment AS DOUBLE) / CAST(a.parta_discharges AS DOUBLE) END AS state_inpatient_payment
FROM stg_claims_partb s
LEFT JOIN stg_providers p ON s.provider_npi = p.provider_npi
LEFT JOIN part_a_state_totals a ON s.provider_state = a.provider_state AND s.claim_year = a.claim_year
