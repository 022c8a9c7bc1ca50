-- uses: provider_stats
-- Provider-years beyond 2 deviations of their specialty-year peers in total services.
WITH peers AS (
    SELECT provider_specialty, claim_year,
           CAST(sum(total_services) AS DOUBLE) / count(total_services) AS specialty_mean_services,
           stddev_samp(CAST(total_services AS DOUBLE)) AS specialty_stddev_services
    FROM provider_stats WHERE provider_specialty IS NOT NULL
    GROUP BY provider_specialty, claim_year
),
scored AS (
    SELECT s.provider_npi, s.provider_name, s.provider_specialty, s.provider_state, s.claim_year, s.total_services,
           p.specialty_mean_services, p.specialty_stddev_services,
           CASE WHEN p.specialty_stddev_services > 0
                THEN (CAST(s.total_services AS DOUBLE) - p.specialty_mean_services) / p.specialty_stddev_services END AS services_z
    FROM provider_stats s JOIN peers p ON s.provider_specialty = p.provider_specialty AND s.claim_year = p.claim_year
)
SELECT * FROM scored WHERE abs(services_z) > 2
