SELECT id_vendas AS venda_id, data_venda, valor_venda,
       nome_veiculo AS veiculo, tipo, valor_sugerido,
       nome_vendedor AS vendedor, nome_cliente AS cliente,
       concessionaria, nome_cidade AS cidade, nome_estado AS estado,
       coalesce(strftime(data_venda, '%Y-%m'), 'unknown') AS mes
FROM ${stage_sales}
LEFT JOIN ${dim_dealerships} ON concessionaria_id = id_concessionarias
LEFT JOIN ${dim_cities} USING (cidade_id)
LEFT JOIN ${dim_states} USING (estado_id)
LEFT JOIN ${dim_vehicles} ON veiculo_id = id_veiculos
LEFT JOIN ${dim_sellers} ON vendedor_id = id_vendedores
LEFT JOIN ${dim_customers} ON cliente_id = id_clientes
