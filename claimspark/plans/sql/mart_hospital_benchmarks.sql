-- uses: stg_claims_parta
-- Hospital payments against national means per diagnosis group and year.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(provider_ccn, '[0-9]{1,6}') THEN lpad(provider_ccn, 6, '0') ELSE provider_ccn END AS ccn,
           CASE WHEN regexp_full_match(drg_code, '[0-9]{1,3}') THEN lpad(drg_code, 3, '0') ELSE drg_code END AS drg,
           claim_year, total_discharges AS discharges, total_discharges * avg_medicare_payment AS payment
    FROM stg_claims_parta
),
compared AS (
    SELECT *,
           CAST(sum(payment) OVER (PARTITION BY drg, claim_year) AS DOUBLE) / sum(discharges) OVER (PARTITION BY drg, claim_year) AS national,
           CAST(sum(payment) OVER (PARTITION BY claim_year) AS DOUBLE) / sum(discharges) OVER (PARTITION BY claim_year) AS year_mean
    FROM rows
)
SELECT ccn AS provider_ccn, claim_year, CAST(sum(discharges) AS BIGINT) AS discharges, count(DISTINCT drg) AS diagnosis_groups,
       CAST(sum(payment) AS DECIMAL(38, 2)) AS total_payment, sum(discharges * national) AS expected_payment,
       CASE WHEN sum(discharges * national) > 0 THEN CAST(sum(payment) AS DOUBLE) / sum(discharges * national) END AS payment_index,
       CASE WHEN any_value(year_mean) > 0 THEN sum(discharges * national) / sum(discharges) / any_value(year_mean) END AS case_mix_index
FROM compared
GROUP BY ccn, claim_year
