-- uses: stg_claims_partb
-- The 20 codes with the greatest total cost.
WITH totals AS (
    SELECT hcpcs_code,
           CAST(sum(total_services * avg_medicare_payment) AS DECIMAL(38, 2)) AS total_cost,
           CAST(sum(total_services) AS BIGINT) AS total_services
    FROM stg_claims_partb GROUP BY hcpcs_code
)
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, hcpcs_code) AS INTEGER) AS rank, hcpcs_code, total_cost, total_services
FROM totals
ORDER BY total_cost DESC, hcpcs_code
LIMIT 20
