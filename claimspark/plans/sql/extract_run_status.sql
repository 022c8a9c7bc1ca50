WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY batch_id ORDER BY logged_at DESC,
               CASE status WHEN 'success' THEN 3 WHEN 'failed' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC) AS rn,
           min(logged_at) OVER (PARTITION BY batch_id) AS started_at,
           max(logged_at) OVER (PARTITION BY batch_id) AS last_logged
    FROM extract_batches
),
runs AS (SELECT * FROM ranked WHERE rn = 1),
chosen AS (
    SELECT batch_id FROM (
        SELECT batch_id, row_number() OVER (PARTITION BY dataset, claim_year ORDER BY logged_at DESC, batch_id DESC) AS r
        FROM runs WHERE status = 'success') WHERE r = 1
)
SELECT batch_id, dataset, claim_year, run_date, trigger, status, started_at,
       CASE WHEN status <> 'running' THEN last_logged END AS finished_at,
       status = 'success' AS is_complete,
       batch_id IN (SELECT batch_id FROM chosen) AS is_chosen
FROM runs
