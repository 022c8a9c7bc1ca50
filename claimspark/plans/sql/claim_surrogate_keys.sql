-- uses: stg_claims_partb
-- MD5 over length-prefixed key values; 'N;' marks NULL.
SELECT provider_npi, provider_name, provider_specialty, provider_state, hcpcs_code, claim_year,
       md5(
           CASE WHEN provider_npi IS NULL THEN 'N;' ELSE length(provider_npi) || ':' || provider_npi || ';' END ||
           CASE WHEN provider_name IS NULL THEN 'N;' ELSE length(provider_name) || ':' || provider_name || ';' END ||
           CASE WHEN provider_specialty IS NULL THEN 'N;' ELSE length(provider_specialty) || ':' || provider_specialty || ';' END ||
           CASE WHEN provider_state IS NULL THEN 'N;' ELSE length(provider_state) || ':' || provider_state || ';' END ||
           CASE WHEN hcpcs_code IS NULL THEN 'N;' ELSE length(hcpcs_code) || ':' || hcpcs_code || ';' END ||
           CASE WHEN claim_year IS NULL THEN 'N;' ELSE length(CAST(claim_year AS VARCHAR)) || ':' || CAST(claim_year AS VARCHAR) || ';' END
       ) AS claim_id
FROM stg_claims_partb
