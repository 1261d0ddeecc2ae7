-- Every check with its number of failures.
WITH checked AS ${checked_columns},
checks AS (
    SELECT model, column_name, 'not_null' AS check_name, NULL AS parent_model FROM checked
    UNION ALL
    SELECT model, column_name, 'unique', NULL FROM checked WHERE is_key
    UNION ALL
    SELECT model, column_name, 'relationships', parent_model
    FROM checked WHERE parent_model IS NOT NULL
),
found AS (
    SELECT model, column_name, 'not_null' AS check_name FROM ${not_null_violations}
    UNION ALL SELECT model, column_name, 'unique' FROM ${unique_violations}
    UNION ALL SELECT model, column_name, 'relationships' FROM ${relationship_violations}
)
SELECT checks.*, count(found.model) AS failures
FROM checks LEFT JOIN found USING (model, column_name, check_name)
GROUP BY ALL
