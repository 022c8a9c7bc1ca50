-- uses: csv_scan, missing_required_columns
SELECT file_name, year, rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn, rndrng_prvdr_city,
       hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, tot_benes, tot_srvcs, tot_bene_day_srvcs,
       avg_mdcr_alowd_amt, avg_submtd_chrg, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt
FROM csv_scan
WHERE file_name NOT IN (SELECT unit FROM missing_required_columns WHERE dataset = 'part_b')
