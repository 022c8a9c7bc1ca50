-- uses: current_part_b
WITH counts AS (
    SELECT 'rndrng_npi' AS column_name, count(*) FILTER (WHERE rndrng_npi IS NULL) AS null_rows FROM current_part_b
    UNION ALL SELECT 'rndrng_prvdr_type', count(*) FILTER (WHERE rndrng_prvdr_type IS NULL) FROM current_part_b
    UNION ALL SELECT 'rndrng_prvdr_state_abrvtn', count(*) FILTER (WHERE rndrng_prvdr_state_abrvtn IS NULL) FROM current_part_b
    UNION ALL SELECT 'hcpcs_cd', count(*) FILTER (WHERE hcpcs_cd IS NULL) FROM current_part_b
    UNION ALL SELECT 'tot_srvcs', count(*) FILTER (WHERE tot_srvcs IS NULL) FROM current_part_b
    UNION ALL SELECT 'avg_mdcr_pymt_amt', count(*) FILTER (WHERE avg_mdcr_pymt_amt IS NULL) FROM current_part_b
)
SELECT c.column_name, CAST(c.null_rows AS BIGINT) AS null_rows
FROM counts c
WHERE c.null_rows > 0
  AND c.column_name IN (SELECT column_name FROM column_contract WHERE dataset = 'part_b' AND is_required)
