-- uses: csv_lines
WITH h AS (
    SELECT file_name, list_transform(fields, lambda f: lower(f)) AS header FROM csv_lines WHERE line_no = 1
),
d AS (
    SELECT c.file_name, c.line_no, c.fields, h.header
    FROM csv_lines c JOIN h USING (file_name)
    WHERE c.line_no > 1 AND trim(c.text) <> '' AND NOT starts_with(c.text, '#') AND len(c.fields) = len(h.header)
)
SELECT file_name, line_no, CAST(regexp_extract(file_name, 'partb_([0-9]{4})', 1) AS INTEGER) AS year,
    fields[list_position(header, 'rndrng_npi')] AS rndrng_npi,
    fields[list_position(header, 'rndrng_prvdr_last_org_name')] AS rndrng_prvdr_last_org_name,
    fields[list_position(header, 'rndrng_prvdr_type')] AS rndrng_prvdr_type,
    fields[list_position(header, 'rndrng_prvdr_state_abrvtn')] AS rndrng_prvdr_state_abrvtn,
    fields[list_position(header, 'rndrng_prvdr_city')] AS rndrng_prvdr_city,
    fields[list_position(header, 'hcpcs_cd')] AS hcpcs_cd,
    fields[list_position(header, 'hcpcs_desc')] AS hcpcs_desc,
    fields[list_position(header, 'hcpcs_drug_ind')] AS hcpcs_drug_ind,
    fields[list_position(header, 'tot_benes')] AS tot_benes,
    fields[list_position(header, 'tot_srvcs')] AS tot_srvcs,
    fields[list_position(header, 'tot_bene_day_srvcs')] AS tot_bene_day_srvcs,
    fields[list_position(header, 'avg_mdcr_alowd_amt')] AS avg_mdcr_alowd_amt,
    fields[list_position(header, 'avg_submtd_chrg')] AS avg_submtd_chrg,
    fields[list_position(header, 'avg_mdcr_pymt_amt')] AS avg_mdcr_pymt_amt,
    fields[list_position(header, 'avg_mdcr_stdzd_amt')] AS avg_mdcr_stdzd_amt
FROM d
