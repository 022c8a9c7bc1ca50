-- uses: extract_units, unit_columns
SELECT u.dataset, u.unit, c.column_name AS missing_column
FROM extract_units u JOIN column_contract c ON c.dataset = u.dataset AND c.is_required
WHERE NOT EXISTS (
    SELECT 1 FROM unit_columns o WHERE o.dataset = u.dataset AND o.unit = u.unit AND lower(o.key) = lower(c.column_name)
)
