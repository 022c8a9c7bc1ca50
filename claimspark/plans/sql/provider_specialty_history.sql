-- uses: stg_claims_partb
-- Reported specialties and states per NPI and year, compared with the last year that had any.
WITH reports AS (
    SELECT nullif(trim(npi, ' '), '') AS provider_npi, year AS report_year,
           nullif(trim(specialty, ' '), '') AS specialty, upper(nullif(trim(state, ' '), '')) AS state
    FROM (
        SELECT provider_npi AS npi, claim_year AS year, provider_specialty AS specialty, provider_state AS state FROM stg_claims_partb
        UNION ALL
        SELECT npi, registry_year, provider_type, provider_state FROM provider_registry
    )
),
years AS (
    SELECT provider_npi, report_year,
           list_sort(list(DISTINCT specialty) FILTER (WHERE specialty IS NOT NULL)) AS specialties,
           list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states
    FROM reports WHERE provider_npi IS NOT NULL
    GROUP BY provider_npi, report_year
),
compared AS (
    SELECT *,
           last_value(specialties IGNORE NULLS) OVER earlier AS previous_specialties,
           last_value(states IGNORE NULLS) OVER earlier AS previous_states
    FROM years
    WINDOW earlier AS (PARTITION BY provider_npi ORDER BY report_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT provider_npi, report_year, coalesce(specialties, []) AS specialties, coalesce(states, []) AS states, previous_specialties,
       coalesce(specialties <> previous_specialties, false) AS specialty_changed,
       coalesce(states <> previous_states, false) AS state_changed
FROM compared
