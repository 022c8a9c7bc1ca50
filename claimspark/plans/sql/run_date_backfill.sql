-- uses: api_fetch_audit, missing_required_columns, current_part_a, current_part_b
-- Outcome of reloading the claim years 2022 to 2025 from the recorded pulls.
WITH asked AS (
    SELECT dataset, claim_year FROM (VALUES ('part_a'), ('part_b')) d(dataset), (VALUES (2022), (2023), (2024), (2025)) y(claim_year)
),
pulls AS (
    SELECT a.dataset, a.year AS claim_year, bool_or(a.status = 'incomplete') AS incomplete, sum(a.records) AS records,
           bool_or(m.unit IS NOT NULL) AS lacking
    FROM api_fetch_audit a
    LEFT JOIN (SELECT DISTINCT dataset, unit FROM missing_required_columns) m ON m.dataset = a.dataset AND m.unit = CAST(a.fetch_id AS VARCHAR)
    GROUP BY a.dataset, a.year
),
held AS (
    SELECT 'part_a' AS dataset, year AS claim_year, count(*) AS n FROM current_part_a GROUP BY year
    UNION ALL
    SELECT 'part_b', year, count(*) FROM current_part_b GROUP BY year
),
judged AS (
    SELECT k.dataset, k.claim_year, p.records, coalesce(h.n, 0) AS before,
           CASE WHEN p.incomplete THEN 'incomplete' WHEN coalesce(p.records, 0) = 0 THEN 'no_records'
                WHEN p.lacking THEN 'missing_columns' ELSE 'landed' END AS outcome
    FROM asked k
    LEFT JOIN pulls p ON p.dataset = k.dataset AND p.claim_year = k.claim_year
    LEFT JOIN held h ON h.dataset = k.dataset AND h.claim_year = k.claim_year
)
SELECT dataset, claim_year, outcome, CAST(before AS BIGINT) AS rows_before,
       CAST(CASE WHEN outcome = 'landed' THEN records ELSE before END AS BIGINT) AS rows_after
FROM judged
