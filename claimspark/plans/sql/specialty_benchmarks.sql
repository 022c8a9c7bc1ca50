-- uses: provider_stats
-- Peer statistics of provider mean payments per specialty and year.
SELECT
    provider_specialty, claim_year,
    CAST(count(*) AS BIGINT) AS provider_rows,
    sum(avg_payment) / count(avg_payment) AS specialty_avg_payment,
    stddev_samp(avg_payment) AS specialty_stddev_payment,
    quantile_cont(avg_payment, 0.5) AS specialty_median_payment
FROM provider_stats
GROUP BY provider_specialty, claim_year
