WITH cells AS MATERIALIZED ${checked_cells}
SELECT model, column_name, parent_model, row_key, value::BIGINT AS missing_value
FROM cells
JOIN ${checked_columns} AS checked USING (model, column_name)
ANTI JOIN (SELECT model AS parent_model, value FROM cells WHERE is_key) USING (parent_model, value)
WHERE parent_model IS NOT NULL AND value IS NOT NULL
