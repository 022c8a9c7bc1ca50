-- uses: stg_claims_partb
-- Payments per provider, code and year beside the facts of the year before.
WITH g AS (
    SELECT provider_npi AS npi, hcpcs_code AS code, claim_year AS y,
           CAST(sum(total_services) AS DOUBLE) AS s, CAST(sum(total_services * avg_medicare_payment) AS DECIMAL(38, 2)) AS t
    FROM stg_claims_partb GROUP BY ALL
),
c AS (SELECT code, y, sum(s) AS s, sum(t) AS t FROM g GROUP BY code, y),
p AS (
    SELECT g.npi, g.y, sum(g.s) AS s, CAST(sum(g.t) AS DOUBLE) AS t, sum(g.s * (CAST(c.t AS DOUBLE) / c.s)) AS usual
    FROM g JOIN c ON c.code = g.code AND c.y = g.y GROUP BY g.npi, g.y
)
SELECT g.npi AS provider_npi, g.code AS hcpcs_code, g.y AS claim_year, CAST(g.t AS DOUBLE) / g.s AS payment,
       CAST(o.t AS DOUBLE) / o.s AS own_payment,
       CASE WHEN c.s - coalesce(o.s, 0) > 0 THEN CAST(c.t - coalesce(o.t, 0) AS DOUBLE) / (c.s - coalesce(o.s, 0)) END AS code_payment,
       CAST(p.s AS BIGINT) AS provider_services,
       CASE WHEN p.usual <> 0 THEN p.t / p.usual END AS price_level,
       CASE WHEN g.y = (SELECT max(y) FROM g) THEN 'test' ELSE 'train' END AS split
FROM g
LEFT JOIN g o ON o.npi = g.npi AND o.code = g.code AND o.y = g.y - 1
LEFT JOIN c ON c.code = g.code AND c.y = g.y - 1
LEFT JOIN p ON p.npi = g.npi AND p.y = g.y - 1
