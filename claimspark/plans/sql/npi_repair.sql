-- uses: stg_claims_partb, check_valid_npi
-- Invalid NPIs with the valid ones of the same name, specialty and state that are one slip away.
WITH invalid AS (
    SELECT provider_npi, provider_name, provider_specialty, provider_state,
           count(*) AS claim_rows, sum(total_services * avg_medicare_payment) AS total_payment
    FROM stg_claims_partb WHERE provider_npi IN (SELECT provider_npi FROM check_valid_npi)
    GROUP BY ALL
),
valid AS (
    SELECT DISTINCT provider_npi AS candidate, lower(provider_name) AS n, lower(provider_specialty) AS sp, lower(provider_state) AS st
    FROM stg_claims_partb WHERE provider_npi NOT IN (SELECT provider_npi FROM check_valid_npi)
)
SELECT provider_npi, provider_name, provider_specialty, provider_state, count(candidate) AS candidates,
       CASE WHEN count(candidate) = 1 THEN min(candidate) END AS repaired_npi,
       claim_rows, CAST(total_payment AS DECIMAL(38, 2)) AS total_payment
FROM invalid LEFT JOIN valid
     ON n = lower(provider_name) AND sp = lower(provider_specialty) AND st = lower(provider_state)
    AND (provider_npi = '' OR damerau_levenshtein(provider_npi, candidate) = 1)
GROUP BY provider_npi, provider_name, provider_specialty, provider_state, claim_rows, total_payment
