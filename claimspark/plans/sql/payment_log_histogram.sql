-- uses: stg_claims_partb
-- Payments per power-of-ten bucket, decided on the decimal value.
WITH b AS (
    SELECT CASE WHEN avg_medicare_payment > 0 THEN
                CASE WHEN avg_medicare_payment >= 1 THEN length(CAST(CAST(floor(avg_medicare_payment) AS BIGINT) AS VARCHAR)) - 1
                     WHEN avg_medicare_payment >= 0.1 THEN -1
                     ELSE -2 END
           END AS bucket,
           avg_medicare_payment <= 0 AS is_non_positive
    FROM stg_claims_partb
)
SELECT CAST(bucket AS INTEGER) AS bucket, is_non_positive,
       CASE WHEN bucket IS NOT NULL THEN pow(10.0, bucket) END AS lower_bound,
       CASE WHEN bucket IS NOT NULL THEN pow(10.0, bucket + 1) END AS upper_bound,
       CAST(count(*) AS BIGINT) AS rows_count
FROM b GROUP BY bucket, is_non_positive
