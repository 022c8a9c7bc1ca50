-- CSV lines with byte-order mark and carriage return removed, split into fields.
WITH l AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM csv_drops
)
SELECT file_name, line_no, text,
       list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda f: CASE WHEN f = '' THEN NULL
                                WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:length(f) - 1], '""', '"')
                                ELSE f END) AS fields
FROM l
