-- uses: pull_records, unit_columns, missing_required_columns
WITH units AS (
    SELECT DISTINCT dataset, fetch_id FROM pull_records
    WHERE CAST(fetch_id AS VARCHAR) NOT IN (SELECT unit FROM missing_required_columns)
),
snap AS (
    SELECT u.dataset, CAST(u.fetch_id AS VARCHAR) AS snapshot_id, u.fetch_id,
           (SELECT max(requested_at) FROM api_pages p WHERE p.fetch_id = u.fetch_id) AS captured_at,
           (SELECT list_sort(list(DISTINCT key)) FROM unit_columns c WHERE c.unit = CAST(u.fetch_id AS VARCHAR) AND c.dataset = u.dataset) AS columns
    FROM units u
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY captured_at DESC, fetch_id DESC) AS rn FROM snap)
SELECT dataset, snapshot_id, captured_at, columns, rn = 1 AS is_latest FROM ranked
