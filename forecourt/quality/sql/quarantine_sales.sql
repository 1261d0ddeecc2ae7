WITH judged AS (
    SELECT id_vendas, valor_venda,
           concat_ws(',',
               if(id_vendas IS NULL, 'null_id', NULL),
               if(count(id_vendas) OVER (PARTITION BY id_vendas) > 1, 'repeated_id', NULL),
               if(id_veiculos IN (SELECT id_veiculos FROM veiculos), NULL, 'vehicle'),
               if(id_concessionarias IN (SELECT id_concessionarias FROM concessionarias),
                  NULL, 'dealership'),
               if(id_vendedores IN (SELECT id_vendedores FROM vendedores), NULL, 'seller'),
               if(id_clientes IN (SELECT id_clientes FROM clientes), NULL, 'customer')) AS broken
    FROM ${stage_sales}
)
SELECT id_vendas, valor_venda, broken = '' AS accepted, nullif(broken, '') AS reasons FROM judged
