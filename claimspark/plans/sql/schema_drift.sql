-- uses: schema_snapshots
WITH hist AS (SELECT DISTINCT ON (snapshot_id) dataset, snapshot_id, captured_at, columns FROM schema_history),
allsnaps AS (
    SELECT dataset, snapshot_id, captured_at, columns FROM hist
    UNION ALL SELECT dataset, snapshot_id, captured_at, columns FROM schema_snapshots
),
prev AS (
    SELECT c.dataset, c.snapshot_id, c.columns,
           (SELECT a.snapshot_id FROM allsnaps a WHERE a.dataset = c.dataset AND a.captured_at < c.captured_at
            ORDER BY a.captured_at DESC, a.snapshot_id DESC LIMIT 1) AS previous_snapshot_id
    FROM schema_snapshots c
),
withcols AS (
    SELECT p.*, (SELECT a.columns FROM allsnaps a WHERE a.snapshot_id = p.previous_snapshot_id LIMIT 1) AS prev_columns
    FROM prev p
)
SELECT dataset, snapshot_id, previous_snapshot_id,
       CASE WHEN previous_snapshot_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_distinct(list_filter(list_transform(columns, lambda x: lower(x)), lambda x: NOT list_contains(list_transform(prev_columns, lambda y: lower(y)), x)))) END AS added,
       CASE WHEN previous_snapshot_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_distinct(list_filter(list_transform(prev_columns, lambda x: lower(x)), lambda x: NOT list_contains(list_transform(columns, lambda y: lower(y)), x)))) END AS removed,
       CASE WHEN previous_snapshot_id IS NULL THEN 'no previous snapshot' END AS note
FROM withcols
