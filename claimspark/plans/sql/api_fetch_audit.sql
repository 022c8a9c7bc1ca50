-- uses: paged_api_scan
WITH f AS (
    SELECT fetch_id, first(dataset) AS dataset, first(year) AS year, count(*) AS requests,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS retries,
           max(requested_at) AS last_requested_at
    FROM api_pages GROUP BY fetch_id
),
u AS (SELECT fetch_id, count(*) AS pages_used, sum(records) AS records FROM paged_api_scan GROUP BY fetch_id)
SELECT f.fetch_id, f.dataset, f.year, CAST(f.requests AS BIGINT) AS requests, CAST(f.retries AS BIGINT) AS retries,
       CAST(coalesce(u.pages_used, 0) AS BIGINT) AS pages_used, CAST(coalesce(u.records, 0) AS BIGINT) AS records,
       CASE WHEN u.pages_used IS NULL THEN 'incomplete' WHEN u.records = 0 THEN 'empty' ELSE 'complete' END AS status,
       f.last_requested_at
FROM f LEFT JOIN u USING (fetch_id)
