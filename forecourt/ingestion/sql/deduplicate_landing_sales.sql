SELECT *, count(*) OVER (PARTITION BY id_vendas) AS copies
FROM vendas
WHERE id_vendas IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_vendas
    ORDER BY coalesce(data_atualizacao, data_inclusao) DESC, id_veiculos DESC,
             id_concessionarias DESC, id_vendedores DESC, id_clientes DESC, valor_pago DESC,
             data_venda DESC, data_inclusao DESC, data_atualizacao DESC
) = 1
