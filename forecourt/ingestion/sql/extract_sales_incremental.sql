WITH mark AS ${marks vendas}
SELECT batch.*,
       CASE WHEN (SELECT max_updated_at FROM mark) IS NULL THEN 'full'
            WHEN id_vendas <= (SELECT max_id FROM mark) THEN 'time'
            WHEN coalesce(data_atualizacao, data_inclusao) >= (SELECT max_updated_at FROM mark)
                THEN 'both'
            ELSE 'key' END AS reason
FROM ${extracted vendas source_vendas} AS batch
ORDER BY id_vendas
