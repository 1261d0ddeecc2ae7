-- The largest key and the latest change time of the landing table $1.
SELECT coalesce(max(id_$1), 0) AS max_id,
       max(coalesce(data_atualizacao, data_inclusao)) AS max_updated_at
FROM $1
