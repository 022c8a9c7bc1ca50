-- uses: stg_claims_partb, stg_providers
SELECT s.provider_npi, s.hcpcs_code, s.claim_year, s.provider_specialty, s.total_services, s.avg_medicare_payment,
       p.provider_name AS ref_name, p.provider_specialty AS ref_specialty, p.provider_state AS ref_state
FROM stg_claims_partb s LEFT JOIN stg_providers p ON s.provider_npi = p.provider_npi
