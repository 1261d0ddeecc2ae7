-- The marks of the landing table $1, and the rows that bear on its time mark.
WITH times AS (SELECT id_$1 AS id, coalesce(data_atualizacao, data_inclusao) AS changed FROM $1)
SELECT '$1' AS table_name,
       count(*) AS row_count,
       coalesce(max(id), 0) AS max_id,
       max(changed) AS max_updated_at,
       count(*) FILTER (changed = (SELECT max(changed) FROM times)) AS rows_on_mark,
       count(*) FILTER (changed IS NULL) AS rows_without_time,
       count(*) FILTER (changed > TIMESTAMP '2025-01-01') AS rows_in_future
FROM times
