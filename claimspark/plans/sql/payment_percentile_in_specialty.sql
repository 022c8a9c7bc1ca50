-- uses: provider_stats
SELECT provider_npi, provider_name, provider_specialty, provider_state, claim_year, avg_payment,
       count(*) OVER (PARTITION BY provider_specialty, claim_year) AS peer_rows,
       CASE WHEN provider_specialty IS NOT NULL AND count(*) OVER (PARTITION BY provider_specialty, claim_year) > 1
            THEN CAST((SELECT count(*) FROM provider_stats q
                       WHERE q.provider_specialty = s.provider_specialty AND q.claim_year = s.claim_year AND q.avg_payment < s.avg_payment) AS DOUBLE)
                 / (count(*) OVER (PARTITION BY provider_specialty, claim_year) - 1) END AS payment_percentile
FROM provider_stats s
