-- uses: pull_records
SELECT DISTINCT dataset, CAST(fetch_id AS VARCHAR) AS unit FROM pull_records
UNION
SELECT DISTINCT 'part_b', file_name FROM csv_drops
