-- uses: pull_records
-- Part B records; keys matched ignoring case, strings decoded, numbers as their JSON text.
WITH r AS (
    SELECT *, list_transform(json_keys(obj), lambda k: lower(k)) AS lkeys, json_keys(obj) AS keys
    FROM pull_records WHERE dataset = 'part_b'
)
SELECT fetch_id, year, page_offset, record_index,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'rndrng_npi')] || '"') AS rndrng_npi,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'rndrng_prvdr_last_org_name')] || '"') AS rndrng_prvdr_last_org_name,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'rndrng_prvdr_type')] || '"') AS rndrng_prvdr_type,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'rndrng_prvdr_state_abrvtn')] || '"') AS rndrng_prvdr_state_abrvtn,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'rndrng_prvdr_city')] || '"') AS rndrng_prvdr_city,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'hcpcs_cd')] || '"') AS hcpcs_cd,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'hcpcs_desc')] || '"') AS hcpcs_desc,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'hcpcs_drug_ind')] || '"') AS hcpcs_drug_ind,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'tot_benes')] || '"') AS tot_benes,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'tot_srvcs')] || '"') AS tot_srvcs,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'tot_bene_day_srvcs')] || '"') AS tot_bene_day_srvcs,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'avg_mdcr_alowd_amt')] || '"') AS avg_mdcr_alowd_amt,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'avg_submtd_chrg')] || '"') AS avg_submtd_chrg,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'avg_mdcr_pymt_amt')] || '"') AS avg_mdcr_pymt_amt,
    json_extract_string(obj, '$."' || keys[list_position(lkeys, 'avg_mdcr_stdzd_amt')] || '"') AS avg_mdcr_stdzd_amt
FROM r
