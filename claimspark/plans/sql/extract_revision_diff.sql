-- uses: extract_run_status
WITH runs AS (
    SELECT batch_id, claim_year, finished_at,
           row_number() OVER (PARTITION BY claim_year ORDER BY finished_at DESC, batch_id DESC) AS r
    FROM extract_run_status WHERE dataset = 'part_b' AND is_complete
),
pair AS (
    SELECT n.claim_year AS year, n.batch_id AS new_batch_id, o.batch_id AS old_batch_id
    FROM runs n JOIN runs o ON n.claim_year = o.claim_year AND n.r = 1 AND o.r = 2
),
tagged AS (
    SELECT p.year, p.new_batch_id, p.old_batch_id, l.batch_id = p.new_batch_id AS is_new,
           l.rndrng_npi, l.rndrng_prvdr_last_org_name, l.rndrng_prvdr_type, l.rndrng_prvdr_state_abrvtn, l.rndrng_prvdr_city,
           l.hcpcs_cd, l.hcpcs_desc, l.hcpcs_drug_ind, l.tot_benes, l.tot_srvcs, l.tot_bene_day_srvcs,
           l.avg_mdcr_alowd_amt, l.avg_submtd_chrg, l.avg_mdcr_pymt_amt, l.avg_mdcr_stdzd_amt
    FROM partb_landed l JOIN pair p ON l.batch_id IN (p.new_batch_id, p.old_batch_id)
),
counted AS (
    SELECT year, new_batch_id, old_batch_id,
           rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn, rndrng_prvdr_city,
           hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, tot_benes, tot_srvcs, tot_bene_day_srvcs,
           avg_mdcr_alowd_amt, avg_submtd_chrg, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt,
           count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE NOT is_new) AS n_old
    FROM tagged
    GROUP BY ALL
)
SELECT year, new_batch_id, old_batch_id, CASE WHEN n_new > n_old THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(n_new - n_old) AS BIGINT) AS copies,
       rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn, rndrng_prvdr_city,
       hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, tot_benes, tot_srvcs, tot_bene_day_srvcs,
       avg_mdcr_alowd_amt, avg_submtd_chrg, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt
FROM counted WHERE n_new <> n_old
