-- uses: conform_to_schema, api_fetch_audit, missing_required_columns
SELECT * FROM conform_to_schema
WHERE fetch_id IN (SELECT fetch_id FROM api_fetch_audit WHERE status = 'complete')
  AND CAST(fetch_id AS VARCHAR) NOT IN (SELECT unit FROM missing_required_columns WHERE dataset = 'part_a')
