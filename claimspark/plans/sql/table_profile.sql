SELECT column_name, CAST(position AS INTEGER) AS position, data_type, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count
FROM (
    SELECT 'batch_id' AS column_name, 1 AS position, 'string' AS data_type, count(*) AS row_count, count(*) - count(batch_id) AS null_count FROM partb_landed
    UNION ALL SELECT 'year', 2, 'int', count(*), count(*) - count(year) FROM partb_landed
    UNION ALL SELECT 'extracted_at', 3, 'timestamp', count(*), count(*) - count(extracted_at) FROM partb_landed
    UNION ALL SELECT 'rndrng_npi', 4, 'string', count(*), count(*) - count(rndrng_npi) FROM partb_landed
    UNION ALL SELECT 'rndrng_prvdr_last_org_name', 5, 'string', count(*), count(*) - count(rndrng_prvdr_last_org_name) FROM partb_landed
    UNION ALL SELECT 'rndrng_prvdr_type', 6, 'string', count(*), count(*) - count(rndrng_prvdr_type) FROM partb_landed
    UNION ALL SELECT 'rndrng_prvdr_state_abrvtn', 7, 'string', count(*), count(*) - count(rndrng_prvdr_state_abrvtn) FROM partb_landed
    UNION ALL SELECT 'rndrng_prvdr_city', 8, 'string', count(*), count(*) - count(rndrng_prvdr_city) FROM partb_landed
    UNION ALL SELECT 'hcpcs_cd', 9, 'string', count(*), count(*) - count(hcpcs_cd) FROM partb_landed
    UNION ALL SELECT 'hcpcs_desc', 10, 'string', count(*), count(*) - count(hcpcs_desc) FROM partb_landed
    UNION ALL SELECT 'hcpcs_drug_ind', 11, 'string', count(*), count(*) - count(hcpcs_drug_ind) FROM partb_landed
    UNION ALL SELECT 'tot_benes', 12, 'string', count(*), count(*) - count(tot_benes) FROM partb_landed
    UNION ALL SELECT 'tot_srvcs', 13, 'string', count(*), count(*) - count(tot_srvcs) FROM partb_landed
    UNION ALL SELECT 'tot_bene_day_srvcs', 14, 'string', count(*), count(*) - count(tot_bene_day_srvcs) FROM partb_landed
    UNION ALL SELECT 'avg_mdcr_alowd_amt', 15, 'string', count(*), count(*) - count(avg_mdcr_alowd_amt) FROM partb_landed
    UNION ALL SELECT 'avg_submtd_chrg', 16, 'string', count(*), count(*) - count(avg_submtd_chrg) FROM partb_landed
    UNION ALL SELECT 'avg_mdcr_pymt_amt', 17, 'string', count(*), count(*) - count(avg_mdcr_pymt_amt) FROM partb_landed
    UNION ALL SELECT 'avg_mdcr_stdzd_amt', 18, 'string', count(*), count(*) - count(avg_mdcr_stdzd_amt) FROM partb_landed
)
