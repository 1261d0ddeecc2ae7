-- The landing table $1 after it is first filled from the source $2.
SELECT '$1' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE $2)) AS column_names,
       count(*) AS rows_loaded,
       count(DISTINCT id_$1) AS distinct_keys,
       coalesce(max(id_$1), 0) AS max_id,
       max(coalesce(data_atualizacao, data_inclusao)) AS max_updated_at
FROM $2
WHERE id_$1 IS NOT NULL
