-- uses: check_row_count, check_not_null, check_unique, check_accepted_values, check_valid_npi, check_payment_range, check_freshness
WITH counts AS (
    SELECT 'check_row_count' AS check_name, (SELECT count(*) FROM check_row_count) AS failures
    UNION ALL SELECT 'check_not_null', (SELECT count(*) FROM check_not_null)
    UNION ALL SELECT 'check_unique', (SELECT count(*) FROM check_unique)
    UNION ALL SELECT 'check_accepted_values', (SELECT count(*) FROM check_accepted_values)
    UNION ALL SELECT 'check_valid_npi', (SELECT count(*) FROM check_valid_npi)
    UNION ALL SELECT 'check_payment_range', (SELECT count(*) FROM check_payment_range)
    UNION ALL SELECT 'check_freshness', (SELECT count(*) FROM check_freshness WHERE status <> 'pass')
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
