SELECT id_vendas AS venda_id, id_veiculos AS veiculo_id, id_concessionarias AS concessionaria_id,
       id_vendedores AS vendedor_id, id_clientes AS cliente_id,
       valor_venda, data_venda, data_inclusao, data_atualizacao
FROM ${stage_sales}
LEFT JOIN (SELECT id_veiculos FROM veiculos) USING (id_veiculos)
LEFT JOIN (SELECT id_concessionarias FROM concessionarias) USING (id_concessionarias)
LEFT JOIN (SELECT id_vendedores FROM vendedores) USING (id_vendedores)
LEFT JOIN (SELECT id_clientes FROM clientes) USING (id_clientes)
