-- The run each dataset and claim year uses: its newest complete run.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY batch_id
               ORDER BY logged_at DESC,
                        CASE status WHEN 'success' THEN 3 WHEN 'failed' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC
           ) AS rn
    FROM extract_batches
),
complete AS (
    SELECT batch_id, dataset, claim_year, logged_at
    FROM ranked
    WHERE rn = 1 AND status = 'success'
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, claim_year ORDER BY logged_at DESC, batch_id DESC) AS rn
    FROM complete
)
SELECT batch_id, dataset, claim_year, logged_at AS success_logged_at
FROM best
WHERE rn = 1
