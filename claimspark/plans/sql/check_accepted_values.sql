-- uses: stg_claims_partb
SELECT 'provider_state' AS column_name, provider_state AS value, CAST(count(*) AS BIGINT) AS rows_count
FROM stg_claims_partb
WHERE provider_state IS NOT NULL AND provider_state NOT IN (
    'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS',
    'MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV',
    'WI','WY','DC','PR','VI','GU','AS','MP')
GROUP BY provider_state
UNION ALL
SELECT 'is_drug_indicator', is_drug_indicator, CAST(count(*) AS BIGINT)
FROM stg_claims_partb
WHERE is_drug_indicator IS NOT NULL AND is_drug_indicator NOT IN ('Y', 'N')
GROUP BY is_drug_indicator
