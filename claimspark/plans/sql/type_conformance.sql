-- uses: current_part_b
WITH v AS (
    SELECT 'tot_benes' AS column_name, 'int' AS staged_type, tot_benes AS raw FROM current_part_b
    UNION ALL SELECT 'tot_srvcs', 'int', tot_srvcs FROM current_part_b
    UNION ALL SELECT 'tot_bene_day_srvcs', 'int', tot_bene_day_srvcs FROM current_part_b
    UNION ALL SELECT 'avg_mdcr_alowd_amt', 'decimal(18,2)', avg_mdcr_alowd_amt FROM current_part_b
    UNION ALL SELECT 'avg_submtd_chrg', 'decimal(18,2)', avg_submtd_chrg FROM current_part_b
    UNION ALL SELECT 'avg_mdcr_pymt_amt', 'decimal(18,2)', avg_mdcr_pymt_amt FROM current_part_b
    UNION ALL SELECT 'avg_mdcr_stdzd_amt', 'decimal(18,2)', avg_mdcr_stdzd_amt FROM current_part_b
),
fit AS (
    SELECT column_name, staged_type, raw,
           CASE WHEN NOT regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN false
                WHEN staged_type = 'int' THEN TRY_CAST(round(TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 10))) AS INTEGER) IS NOT NULL
                ELSE TRY_CAST(round(TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) IS NOT NULL END AS fits
    FROM v
)
SELECT column_name, staged_type, CAST(count(raw) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND NOT fits) AS BIGINT) AS bad_values
FROM fit GROUP BY column_name, staged_type
