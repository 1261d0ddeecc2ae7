SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes,
       ${to_money valor_pago} AS valor_venda, data_venda,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM vendas
