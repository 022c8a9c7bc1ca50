WITH newest AS (
    SELECT 'part_a' AS dataset, max(extracted_at) AS newest_extracted_at FROM parta_landed
    UNION ALL
    SELECT 'part_b', max(extracted_at) FROM partb_landed
)
SELECT dataset, newest_extracted_at,
       CAST(epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(newest_extracted_at) AS DOUBLE) / 3.6e9 AS age_hours,
       CASE WHEN CAST(epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(newest_extracted_at) AS DOUBLE) / 3.6e9 <= 24 THEN 'pass'
            WHEN CAST(epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(newest_extracted_at) AS DOUBLE) / 3.6e9 <= 48 THEN 'warn'
            ELSE 'fail' END AS status
FROM newest
