-- What a load of the landing table $1 from the source $2 does, and what a second one would take.
WITH batch AS ${extracted $1 $2},
after AS (
    SELECT count(*) AS rows_after,
           coalesce(max(id_$1), 0) AS max_id,
           max(coalesce(data_atualizacao, data_inclusao)) AS max_updated_at
    FROM ${loaded $1 $2}
)
SELECT '$1' AS table_name,
       (SELECT count(*) FROM batch) AS rows_loaded,
       (SELECT count(*) FROM $1 SEMI JOIN batch USING (id_$1)) AS rows_replaced,
       after.*,
       (SELECT count(id_$1)
        FROM $2
        WHERE max_updated_at IS NULL
           OR id_$1 > max_id
           OR coalesce(data_atualizacao, data_inclusao) >= max_updated_at) AS rows_loaded_again
FROM after
