-- uses: unit_columns
WITH names AS (SELECT DISTINCT dataset, unit, lower(key) AS column_name FROM unit_columns WHERE key IS NOT NULL)
SELECT n.dataset, n.unit, n.column_name,
       coalesce((SELECT bool_or(c.is_expected) FROM column_contract c WHERE c.dataset = n.dataset AND lower(c.column_name) = n.column_name), false) AS is_expected
FROM names n
WHERE NOT coalesce((SELECT bool_or(c.is_required) FROM column_contract c WHERE c.dataset = n.dataset AND lower(c.column_name) = n.column_name), false)
