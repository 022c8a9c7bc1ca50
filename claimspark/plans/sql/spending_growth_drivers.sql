-- uses: stg_claims_partb
-- Yearly payment change per specialty, split by procedures kept, new and dropped.
WITH sums AS (
    SELECT provider_specialty AS spec, hcpcs_code AS code, claim_year AS y, sum(total_services) AS s, sum(total_services * avg_medicare_payment) AS t
    FROM stg_claims_partb GROUP BY ALL
),
pairs AS (
    SELECT coalesce(n.spec, o.spec) AS spec, coalesce(n.y, o.y + 1) AS y, o.s AS s0, o.t AS t0, n.s AS s1, n.t AS t1
    FROM sums n FULL JOIN sums o ON n.spec IS NOT DISTINCT FROM o.spec AND n.code = o.code AND n.y = o.y + 1
)
SELECT spec AS provider_specialty, y AS claim_year,
       CAST(coalesce(sum(t0), 0) AS DECIMAL(38, 2)) AS previous_payment, CAST(coalesce(sum(t1), 0) AS DECIMAL(38, 2)) AS current_payment,
       coalesce(sum(CAST(s1 - s0 AS DOUBLE) * (CAST(t0 AS DOUBLE) / CAST(s0 AS DOUBLE))), 0) AS volume_effect,
       coalesce(sum((CAST(t1 AS DOUBLE) / CAST(s1 AS DOUBLE) - CAST(t0 AS DOUBLE) / CAST(s0 AS DOUBLE)) * CAST(s1 AS DOUBLE)), 0) AS price_effect,
       CAST(coalesce(sum(t1) FILTER (WHERE s0 IS NULL), 0) AS DECIMAL(38, 2)) AS new_procedures,
       CAST(coalesce(-sum(t0) FILTER (WHERE s1 IS NULL), 0) AS DECIMAL(38, 2)) AS dropped_procedures
FROM pairs
WHERE y IN (SELECT y FROM sums) AND y - 1 IN (SELECT y FROM sums)
GROUP BY spec, y
