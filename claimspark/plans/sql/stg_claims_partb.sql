-- uses: current_part_b
-- Staged Part B: trimmed text, counts rounded half away from zero, amounts to cents.
WITH typed AS (
    SELECT
        trim(rndrng_npi, ' ') AS provider_npi,
        trim(rndrng_prvdr_last_org_name, ' ') AS provider_name,
        trim(rndrng_prvdr_type, ' ') AS provider_specialty,
        trim(rndrng_prvdr_state_abrvtn, ' ') AS provider_state,
        trim(rndrng_prvdr_city, ' ') AS provider_city,
        trim(hcpcs_cd, ' ') AS hcpcs_code,
        trim(hcpcs_desc, ' ') AS hcpcs_description,
        trim(hcpcs_drug_ind, ' ') AS is_drug_indicator,
        CASE WHEN regexp_full_match(trim(tot_benes, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(tot_benes, ' ') AS DECIMAL(38, 10))) AS INTEGER) END AS total_beneficiaries,
        CASE WHEN regexp_full_match(trim(tot_srvcs, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(tot_srvcs, ' ') AS DECIMAL(38, 10))) AS INTEGER) END AS total_services,
        CASE WHEN regexp_full_match(trim(tot_bene_day_srvcs, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(tot_bene_day_srvcs, ' ') AS DECIMAL(38, 10))) AS INTEGER) END AS total_beneficiary_day_services,
        CASE WHEN regexp_full_match(trim(avg_mdcr_alowd_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_mdcr_alowd_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_medicare_allowed_amount,
        CASE WHEN regexp_full_match(trim(avg_submtd_chrg, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_submtd_chrg, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_submitted_charge,
        CASE WHEN regexp_full_match(trim(avg_mdcr_pymt_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_mdcr_pymt_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_medicare_payment,
        CASE WHEN regexp_full_match(trim(avg_mdcr_stdzd_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_mdcr_stdzd_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_medicare_standardized_amount,
        CAST(year AS INTEGER) AS claim_year,
        TIMESTAMPTZ '2025-07-01 00:00:00+00' AS dbt_loaded_at
    FROM current_part_b
)
SELECT *
FROM typed
WHERE provider_npi IS NOT NULL
  AND hcpcs_code IS NOT NULL
  AND total_services > 0
  AND avg_medicare_payment >= 0
  AND claim_year BETWEEN 2013 AND 2025
