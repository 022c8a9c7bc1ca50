-- uses: int_procedure_rollup
SELECT c.hcpcs_code, c.claim_year, c.providers, c.total_services, c.weighted_avg_payment,
       p.weighted_avg_payment AS prev_weighted_avg_payment,
       CASE WHEN p.weighted_avg_payment > 0 THEN (c.weighted_avg_payment - p.weighted_avg_payment) / p.weighted_avg_payment END AS price_growth
FROM int_procedure_rollup c
LEFT JOIN int_procedure_rollup p ON c.hcpcs_code = p.hcpcs_code AND c.claim_year = p.claim_year + 1
