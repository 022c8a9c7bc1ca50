-- uses: mart_ml_features, rank_in_specialty, years_active
SELECT m.*, r.rank_in_specialty, y.years_active
FROM mart_ml_features m
LEFT JOIN rank_in_specialty r
       ON m.provider_npi IS NOT DISTINCT FROM r.provider_npi AND m.provider_name IS NOT DISTINCT FROM r.provider_name
      AND m.provider_specialty IS NOT DISTINCT FROM r.provider_specialty AND m.provider_state IS NOT DISTINCT FROM r.provider_state
      AND m.claim_year = r.claim_year
LEFT JOIN years_active y ON m.provider_npi = y.provider_npi AND m.claim_year = y.claim_year
