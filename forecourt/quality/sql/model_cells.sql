-- One row per row of the model $1, defined by $2, and per checked column: its key $3, and $4.
SELECT '$1' AS model, column_name, column_name = '$3' AS is_key, row_key, value
FROM (SELECT $3 AS row_key, COLUMNS(*)::VARCHAR FROM (SELECT $3, $4 FROM ${$2}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN ($3, $4))
