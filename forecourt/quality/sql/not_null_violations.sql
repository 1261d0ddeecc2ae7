SELECT model, column_name, row_key FROM ${checked_cells} WHERE value IS NULL
