-- uses: pull_records, csv_lines
-- Observed column names per extract unit: complete pulls with records, and CSV files.
SELECT DISTINCT dataset, CAST(fetch_id AS VARCHAR) AS unit, unnest(json_keys(obj)) AS key FROM pull_records
UNION
SELECT 'part_b', file_name, unnest(fields) FROM csv_lines WHERE line_no = 1
