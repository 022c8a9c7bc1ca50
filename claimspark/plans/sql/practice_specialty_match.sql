-- uses: stg_claims_partb, stg_providers
-- Cosine between each provider's services per code and those of every specialty without that provider.
WITH profile AS (
    SELECT s.provider_npi AS npi, nullif(p.provider_specialty, '') AS specialty, s.hcpcs_code AS code, CAST(sum(s.total_services) AS DOUBLE) AS n
    FROM stg_claims_partb s JOIN stg_providers p USING (provider_npi)
    GROUP BY ALL
),
providers AS (SELECT DISTINCT npi, specialty FROM profile),
groups AS (SELECT specialty, count(*) AS members FROM providers WHERE specialty IS NOT NULL GROUP BY specialty),
of_group AS (SELECT specialty, code, sum(n) AS n FROM profile WHERE specialty IS NOT NULL GROUP BY ALL),
others AS (
    SELECT p.npi, p.specialty AS own, g.specialty AS other, g.code, g.n - coalesce(mine.n, 0) AS n
    FROM providers p JOIN of_group g ON true
    LEFT JOIN profile mine ON mine.npi = p.npi AND mine.code = g.code AND mine.specialty = g.specialty
),
compared AS (
    SELECT o.npi, o.own, o.other,
           CASE WHEN sum(o.n * o.n) > 0 THEN coalesce(sum(o.n * p.n), 0) / sqrt(sum(o.n * o.n)) / (SELECT sqrt(sum(q.n * q.n)) FROM profile q WHERE q.npi = o.npi) ELSE 0 END AS likeness
    FROM others o LEFT JOIN profile p ON p.npi = o.npi AND p.code = o.code
    GROUP BY o.npi, o.own, o.other
),
best AS (SELECT npi, max(likeness) AS greatest FROM compared GROUP BY npi HAVING max(likeness) > 0),
closest AS (
    SELECT c.npi, coalesce(min(c.other) FILTER (WHERE c.other = c.own), min(c.other)) AS other, any_value(b.greatest) AS greatest
    FROM compared c JOIN best b ON b.npi = c.npi AND c.likeness >= b.greatest - 1e-9
    GROUP BY c.npi
)
SELECT p.npi AS provider_npi, p.specialty, CASE WHEN g.members > 1 THEN o.likeness END AS own_similarity,
       c.other AS closest_specialty, c.greatest AS closest_similarity, coalesce(c.other <> p.specialty, false) AS is_mismatch
FROM providers p
LEFT JOIN groups g ON g.specialty = p.specialty
LEFT JOIN compared o ON o.npi = p.npi AND o.other = p.specialty
LEFT JOIN closest c ON c.npi = p.npi
