-- uses: stg_claims_partb
-- Luhn over '80840' || NPI: double every second digit from the right, starting left of the check digit.
WITH npis AS (
    SELECT provider_npi, CAST(count(*) AS BIGINT) AS rows_count FROM stg_claims_partb GROUP BY provider_npi
),
digits AS (
    SELECT provider_npi, rows_count,
           regexp_full_match(provider_npi, '[0-9]{10}') AS ten_digits,
           CASE WHEN regexp_full_match(provider_npi, '[0-9]{10}') THEN '80840' || provider_npi ELSE '000000000000000' END AS payload
    FROM npis
),
luhn AS (
    SELECT provider_npi, rows_count, ten_digits,
           CASE WHEN ten_digits THEN (
               SELECT sum(CASE WHEN (15 - i) % 2 = 1
                               THEN (CAST(substr(payload, i, 1) AS INTEGER) * 2) // 10 + (CAST(substr(payload, i, 1) AS INTEGER) * 2) % 10
                               ELSE CAST(substr(payload, i, 1) AS INTEGER) END)
               FROM range(1, 16) t(i)) % 10 = 0 END AS luhn_ok
    FROM digits
)
SELECT provider_npi, CASE WHEN NOT ten_digits THEN 'format' ELSE 'check_digit' END AS reason, rows_count
FROM luhn
WHERE NOT ten_digits OR NOT luhn_ok
