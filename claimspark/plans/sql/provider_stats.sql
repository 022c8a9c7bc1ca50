-- uses: stg_claims_partb
-- Provider-year statistics of staged Part B rows.
SELECT
    provider_npi, provider_name, provider_specialty, provider_state, claim_year,
    CAST(count(DISTINCT hcpcs_code) AS BIGINT) AS procedure_diversity,
    CAST(sum(total_services) AS BIGINT) AS total_services,
    CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
    CAST(sum(total_services) AS DOUBLE) / count(total_services) AS avg_services_per_procedure,
    CAST(sum(avg_medicare_payment) AS DOUBLE) / count(avg_medicare_payment) AS avg_payment,
    stddev_samp(CAST(avg_medicare_payment AS DOUBLE)) AS stddev_payment,
    min(avg_medicare_payment) AS min_payment,
    max(avg_medicare_payment) AS max_payment,
    CAST(sum(avg_medicare_allowed_amount) AS DOUBLE) / count(avg_medicare_allowed_amount) AS avg_allowed_amount,
    CAST(sum(avg_submitted_charge) AS DOUBLE) / count(avg_submitted_charge) AS avg_submitted_charge,
    CASE WHEN CAST(sum(avg_medicare_allowed_amount) AS DOUBLE) / count(avg_medicare_allowed_amount) > 0
         THEN (CAST(sum(avg_submitted_charge) AS DOUBLE) / count(avg_submitted_charge))
              / (CAST(sum(avg_medicare_allowed_amount) AS DOUBLE) / count(avg_medicare_allowed_amount)) END AS markup_ratio,
    CASE WHEN sum(total_beneficiaries) > 0
         THEN CAST(sum(total_services * avg_medicare_payment) AS DOUBLE) / CAST(sum(total_beneficiaries) AS DOUBLE) END AS cost_per_beneficiary
FROM stg_claims_partb
GROUP BY provider_npi, provider_name, provider_specialty, provider_state, claim_year
