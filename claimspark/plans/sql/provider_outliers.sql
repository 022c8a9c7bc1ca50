-- uses: mart_provider_utilization
WITH stats AS (
    SELECT specialty, sum(avg_payment_per_claim) / count(avg_payment_per_claim) AS mean_payment,
           stddev_samp(avg_payment_per_claim) AS sd
    FROM mart_provider_utilization WHERE specialty IS NOT NULL GROUP BY specialty
)
SELECT u.*, s.mean_payment,
       CASE WHEN s.sd > 0 THEN (u.avg_payment_per_claim - s.mean_payment) / s.sd END AS z_score
FROM mart_provider_utilization u JOIN stats s ON u.specialty = s.specialty
WHERE s.sd > 0 AND abs((u.avg_payment_per_claim - s.mean_payment) / s.sd) > 2
ORDER BY z_score DESC, provider_npi
