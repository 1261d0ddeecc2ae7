-- The rows of the source $2 that the next load of the landing table $1 takes.
WITH mark AS ${marks $1}
SELECT *
FROM $2
WHERE id_$1 IS NOT NULL
  AND ((SELECT max_updated_at FROM mark) IS NULL
       OR id_$1 > (SELECT max_id FROM mark)
       OR coalesce(data_atualizacao, data_inclusao) >= (SELECT max_updated_at FROM mark))
