-- Pages of each complete pull: lowest successful attempt per offset, up to the first short page.
WITH ok AS (
    SELECT fetch_id, page_offset,
           arg_min(page_id, attempt * 1000000000 + page_id) AS page_id,
           first(dataset) AS dataset, first(year) AS year, max(page_size) AS page_size
    FROM api_pages WHERE http_status = 200
    GROUP BY fetch_id, page_offset
),
ok_pages AS (
    SELECT o.*, CAST(json_array_length(p.body) AS INTEGER) AS records
    FROM ok o JOIN api_pages p ON p.page_id = o.page_id
),
stops AS (
    SELECT fetch_id, min(page_offset) FILTER (WHERE records < page_size) AS stop, max(page_size) AS size
    FROM ok_pages GROUP BY fetch_id
),
complete AS (
    SELECT o.fetch_id, s.stop
    FROM ok_pages o JOIN stops s USING (fetch_id)
    WHERE o.page_offset <= s.stop
    GROUP BY o.fetch_id, s.stop, s.size
    HAVING count(*) = s.stop / s.size + 1 AND count(*) FILTER (WHERE o.page_offset % s.size <> 0) = 0 AND count(*) <= 500
)
SELECT o.fetch_id, o.dataset, o.year, o.page_offset, o.page_id, o.records, o.page_offset = c.stop AS is_last
FROM ok_pages o JOIN complete c USING (fetch_id)
WHERE o.page_offset <= c.stop
