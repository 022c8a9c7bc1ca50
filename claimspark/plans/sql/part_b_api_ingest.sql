-- uses: json_pages_scan, api_fetch_audit, missing_required_columns
SELECT fetch_id, year, rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn, rndrng_prvdr_city,
       hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, tot_benes, tot_srvcs, tot_bene_day_srvcs,
       avg_mdcr_alowd_amt, avg_submtd_chrg, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt
FROM json_pages_scan
WHERE fetch_id IN (SELECT fetch_id FROM api_fetch_audit WHERE status = 'complete')
  AND CAST(fetch_id AS VARCHAR) NOT IN (SELECT unit FROM missing_required_columns WHERE dataset = 'part_b')
