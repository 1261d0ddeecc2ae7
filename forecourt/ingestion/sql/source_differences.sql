-- How each key of the landed rows $2 disagrees with the source of the table $1, if it does.
WITH landed AS (SELECT * FROM $2 WHERE id_$1 IS NOT NULL),
stale AS (SELECT * FROM landed EXCEPT SELECT * FROM source_$1),
counts AS (
    SELECT id_$1 AS key_value, count(l.id_$1) AS landed_rows, count(s.id_$1) AS source_rows
    FROM landed AS l FULL JOIN source_$1 AS s USING (id_$1)
    GROUP BY 1
)
SELECT '$1' AS table_name, key_value, landed_rows,
       CASE WHEN landed_rows = 0 THEN 'never_loaded'
            WHEN source_rows = 0 THEN 'deleted_at_source'
            WHEN key_value IN (SELECT id_$1 FROM stale) THEN 'stale'
            WHEN landed_rows > 1 THEN 'repeated' END AS kind
FROM counts
