-- uses: json_pages_scan, api_fetch_audit, missing_required_columns, current_part_a, current_part_b
-- Raw Part B rows after the daily runs. api_pages must hold the pages of daily_pulls.
WITH RECURSIVE pulls AS (
    SELECT d.run_date, a.dataset, sum(a.records) AS n,
           bool_and(a.status <> 'incomplete') AND bool_and(m.unit IS NULL) AND sum(a.records) > 0 AS sound
    FROM api_fetch_audit a
    JOIN (SELECT DISTINCT fetch_id, run_date FROM daily_pulls) d USING (fetch_id)
    LEFT JOIN (SELECT DISTINCT dataset, unit FROM missing_required_columns) m ON m.dataset = a.dataset AND m.unit = CAST(a.fetch_id AS VARCHAR)
    GROUP BY d.run_date, a.dataset
),
runs AS (
    SELECT a.run_date, year(a.run_date) AS year, a.n AS n_a, b.n AS n_b, a.sound AND b.sound AS sound,
           row_number() OVER (PARTITION BY year(a.run_date) ORDER BY a.run_date) AS i
    FROM pulls a JOIN pulls b ON b.run_date = a.run_date AND a.dataset = 'part_a' AND b.dataset = 'part_b'
),
state AS (
    SELECT y.year, CAST(0 AS BIGINT) AS i, CAST(NULL AS DATE) AS published,
           CAST((SELECT count(*) FROM current_part_a c WHERE c.year = y.year) AS HUGEINT) AS n_a,
           CAST((SELECT count(*) FROM current_part_b c WHERE c.year = y.year) AS HUGEINT) AS n_b
    FROM (SELECT DISTINCT year FROM runs) y
    UNION ALL
    SELECT s.year, r.i, CASE WHEN ok THEN r.run_date ELSE s.published END, CASE WHEN ok THEN r.n_a ELSE s.n_a END, CASE WHEN ok THEN r.n_b ELSE s.n_b END
    FROM state s JOIN runs r ON r.year = s.year AND r.i = s.i + 1,
         LATERAL (SELECT r.sound AND 100 * r.n_a >= 80 * s.n_a AND 100 * r.n_b >= 80 * s.n_b AS ok) o
),
published AS (
    SELECT year, max(published) AS run_date FROM state GROUP BY year HAVING max(published) IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, COLUMNS('rndrng_.*|hcpcs_.*|tot_.*|avg_.*')
FROM current_part_b WHERE year NOT IN (SELECT year FROM published)
UNION ALL BY NAME
SELECT CAST(j.year AS INTEGER) AS year, COLUMNS('rndrng_.*|hcpcs_.*|tot_.*|avg_.*')
FROM json_pages_scan j
WHERE j.fetch_id IN (SELECT d.fetch_id FROM daily_pulls d JOIN published p ON p.run_date = d.run_date WHERE d.dataset = 'part_b')
