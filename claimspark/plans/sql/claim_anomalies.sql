-- uses: stg_claims_partb
-- Staged rows beyond 2 deviations of their code-year peers in payment or markup.
WITH rows AS (
    SELECT provider_npi, hcpcs_code, claim_year, avg_medicare_payment,
           CASE WHEN avg_medicare_allowed_amount > 0
                THEN CAST(avg_submitted_charge AS DOUBLE) / CAST(avg_medicare_allowed_amount AS DOUBLE) END AS markup
    FROM stg_claims_partb
),
peers AS (
    SELECT hcpcs_code, claim_year,
           CAST(sum(avg_medicare_payment) AS DOUBLE) / count(avg_medicare_payment) AS pay_mean,
           stddev_samp(CAST(avg_medicare_payment AS DOUBLE)) AS pay_sd,
           sum(markup) / count(markup) AS mk_mean,
           stddev_samp(markup) AS mk_sd
    FROM rows GROUP BY hcpcs_code, claim_year
),
scored AS (
    SELECT r.*,
           CASE WHEN p.pay_sd > 0 THEN (CAST(r.avg_medicare_payment AS DOUBLE) - p.pay_mean) / p.pay_sd END AS payment_z,
           CASE WHEN p.mk_sd > 0 THEN (r.markup - p.mk_mean) / p.mk_sd END AS markup_z
    FROM rows r JOIN peers p USING (hcpcs_code, claim_year)
)
SELECT provider_npi, hcpcs_code, claim_year, avg_medicare_payment, markup, payment_z, markup_z,
       coalesce(abs(payment_z) > 2, false) AS is_payment_outlier,
       coalesce(abs(markup_z) > 2, false) AS is_markup_outlier
FROM scored
WHERE coalesce(abs(payment_z) > 2, false) OR coalesce(abs(markup_z) > 2, false)
