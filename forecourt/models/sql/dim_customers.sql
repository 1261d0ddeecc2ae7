SELECT * RENAME (id_clientes AS cliente_id, cliente AS nome_cliente,
                 id_concessionarias AS concessionaria_id)
FROM ${stage_customers}
