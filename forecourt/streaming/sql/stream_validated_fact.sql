WITH judged AS (
    SELECT *,
           coalesce(id_veiculos IN (SELECT id_veiculos FROM veiculos)
                AND id_concessionarias IN (SELECT id_concessionarias FROM concessionarias)
                AND id_vendedores IN (SELECT id_vendedores FROM source_vendedores)
                AND id_clientes IN (SELECT id_clientes FROM source_clientes), false) AS is_valid,
           coalesce(data_atualizacao, data_inclusao) AS changed
    FROM feed_vendas
),
rejections AS (
    SELECT id_vendas, count(DISTINCT change_id) FILTER (NOT is_valid) AS rejected_changes
    FROM judged
    GROUP BY id_vendas
)
SELECT id_vendas AS venda_id, id_veiculos AS veiculo_id, id_concessionarias AS concessionaria_id,
       id_vendedores AS vendedor_id, id_clientes AS cliente_id,
       ${to_money valor_pago} AS valor_venda, data_venda, data_inclusao,
       changed AS data_atualizacao, rejected_changes
FROM judged JOIN rejections USING (id_vendas)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id_vendas ORDER BY changed DESC, change_id DESC) = 1
