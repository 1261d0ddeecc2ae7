SELECT model, column_name, row_key AS key_value, count(*) AS n_rows
FROM ${checked_cells}
WHERE is_key AND row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
