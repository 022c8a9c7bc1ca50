-- uses: current_part_b
WITH v AS (
    SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'tot_benes' AS column_name, 'int' AS staged_type, tot_benes AS raw_value FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'tot_srvcs', 'int', tot_srvcs FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'tot_bene_day_srvcs', 'int', tot_bene_day_srvcs FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'avg_mdcr_alowd_amt', 'decimal(18,2)', avg_mdcr_alowd_amt FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'avg_submtd_chrg', 'decimal(18,2)', avg_submtd_chrg FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'avg_mdcr_pymt_amt', 'decimal(18,2)', avg_mdcr_pymt_amt FROM current_part_b
    UNION ALL SELECT batch_id, year, rndrng_npi, hcpcs_cd, 'avg_mdcr_stdzd_amt', 'decimal(18,2)', avg_mdcr_stdzd_amt FROM current_part_b
)
SELECT batch_id, year, rndrng_npi, hcpcs_cd, column_name, raw_value
FROM v
WHERE raw_value IS NOT NULL AND NOT (
    regexp_full_match(trim(raw_value, ' '), '[+-]?[0-9]+(\.[0-9]+)?') AND
    CASE WHEN staged_type = 'int' THEN TRY_CAST(round(TRY_CAST(trim(raw_value, ' ') AS DECIMAL(38, 10))) AS INTEGER) IS NOT NULL
         ELSE TRY_CAST(round(TRY_CAST(trim(raw_value, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) IS NOT NULL END)
