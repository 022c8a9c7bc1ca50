-- uses: stg_claims_parta
SELECT CAST(count(*) AS BIGINT) AS row_count FROM stg_claims_parta HAVING count(*) < 800000
