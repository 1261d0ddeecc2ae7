-- What a load of $1 does that ignores change times after the last load and looks back a week.
WITH mark AS (
    SELECT max(changed_at) - INTERVAL 7 DAY AS since
    FROM (SELECT coalesce(data_atualizacao, data_inclusao) AS changed_at FROM $1)
    WHERE changed_at <= TIMESTAMP '2025-01-01'
),
batch AS (
    SELECT *
    FROM source_$1
    WHERE (SELECT since FROM mark) IS NULL
       OR id_$1 > (SELECT max_id FROM ${marks $1})
       OR coalesce(data_atualizacao, data_inclusao) >= (SELECT since FROM mark)
),
stored AS (SELECT * FROM $1 ANTI JOIN batch USING (id_$1) UNION ALL BY NAME SELECT * FROM batch)
SELECT '$1' AS table_name,
       (SELECT count(*) FROM batch) AS rows_loaded,
       (SELECT count(*) FROM $1 SEMI JOIN batch USING (id_$1)) AS rows_replaced,
       count(*) AS rows_after,
       coalesce(max(id_$1), 0) AS max_id,
       max(coalesce(data_atualizacao, data_inclusao)) AS max_updated_at
FROM stored
