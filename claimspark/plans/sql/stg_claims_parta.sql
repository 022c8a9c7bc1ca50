-- uses: current_part_a
-- Staged Part A: hospital and diagnosis group keys, discharges as volume.
WITH typed AS (
    SELECT
        trim(rndrng_prvdr_ccn, ' ') AS provider_ccn,
        trim(rndrng_prvdr_org_name, ' ') AS provider_name,
        trim(rndrng_prvdr_state_abrvtn, ' ') AS provider_state,
        trim(drg_cd, ' ') AS drg_code,
        trim(drg_desc, ' ') AS drg_description,
        CASE WHEN regexp_full_match(trim(tot_dschrgs, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(tot_dschrgs, ' ') AS DECIMAL(38, 10))) AS INTEGER) END AS total_discharges,
        CASE WHEN regexp_full_match(trim(avg_submtd_cvrd_chrg, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_submtd_cvrd_chrg, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_submitted_covered_charge,
        CASE WHEN regexp_full_match(trim(avg_ttl_pymt_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_ttl_pymt_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_total_payment,
        CASE WHEN regexp_full_match(trim(avg_mdcr_pymt_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(trim(avg_mdcr_pymt_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS avg_medicare_payment,
        CAST(year AS INTEGER) AS claim_year,
        TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at
    FROM current_part_a
)
SELECT *
FROM typed
WHERE provider_ccn IS NOT NULL
  AND drg_code IS NOT NULL
  AND total_discharges > 0
  AND avg_medicare_payment >= 0
  AND claim_year BETWEEN 2013 AND 2025
