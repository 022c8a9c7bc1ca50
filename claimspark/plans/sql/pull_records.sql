-- uses: paged_api_scan
-- Every JSON object of the chosen pages, with its position in the page.
WITH chosen AS (
    SELECT s.fetch_id, s.dataset, s.year, s.page_offset, p.body
    FROM paged_api_scan s JOIN api_pages p ON p.page_id = s.page_id
),
idx AS (
    SELECT fetch_id, dataset, year, page_offset, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
    FROM chosen
)
SELECT fetch_id, dataset, year, page_offset, CAST(i AS INTEGER) AS record_index,
       json_extract(body, '$[' || i || ']') AS obj
FROM idx
