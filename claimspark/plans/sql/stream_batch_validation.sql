WITH t AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(tot_srvcs, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(tot_srvcs, ' ') AS DECIMAL(38, 10))) AS INTEGER) END AS services,
        CASE WHEN regexp_full_match(trim(avg_mdcr_pymt_amt, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(avg_mdcr_pymt_amt, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS payment
    FROM partb_landed
),
flags AS (
    SELECT batch_id, year, extracted_at,
        NOT coalesce(trim(rndrng_npi, ' ') IS NOT NULL AND trim(hcpcs_cd, ' ') IS NOT NULL AND services > 0 AND payment >= 0 AND year BETWEEN 2013 AND 2025, false) AS dropped,
        list_bool_or([
            raw IS NOT NULL AND NOT coalesce(regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(round(TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 10))) AS INTEGER) IS NOT NULL, false)
            FOR raw IN [tot_benes, tot_srvcs, tot_bene_day_srvcs]
        ]) OR list_bool_or([
            raw IS NOT NULL AND NOT coalesce(regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(round(TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) IS NOT NULL, false)
            FOR raw IN [avg_mdcr_alowd_amt, avg_submtd_chrg, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt]
        ]) AS bad
    FROM t
)
SELECT batch_id, max(year) AS year, CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) FILTER (WHERE dropped) AS BIGINT) AS rows_dropped,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_bad_values,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM flags GROUP BY batch_id
