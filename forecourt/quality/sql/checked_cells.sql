-- Every value that some check looks at.
FROM ${model_cells stg_estados stage_states id_estados sigla}
UNION ALL FROM ${model_cells stg_cidades stage_cities id_cidades id_estados}
UNION ALL FROM ${model_cells stg_concessionarias stage_dealerships id_concessionarias id_cidades}
UNION ALL FROM ${model_cells stg_vendedores stage_sellers id_vendedores id_concessionarias}
UNION ALL FROM ${model_cells stg_clientes stage_customers id_clientes id_concessionarias}
UNION ALL FROM ${model_cells stg_veiculos stage_vehicles id_veiculos valor}
UNION ALL FROM ${model_cells stg_vendas stage_sales id_vendas id_veiculos,id_concessionarias,id_vendedores,id_clientes}
UNION ALL FROM ${model_cells dim_estados dim_states estado_id sigla}
UNION ALL FROM ${model_cells dim_cidades dim_cities cidade_id estado_id}
UNION ALL FROM ${model_cells dim_concessionarias dim_dealerships concessionaria_id cidade_id}
UNION ALL FROM ${model_cells dim_vendedores dim_sellers vendedor_id concessionaria_id}
UNION ALL FROM ${model_cells dim_clientes dim_customers cliente_id concessionaria_id}
UNION ALL FROM ${model_cells dim_veiculos dim_vehicles veiculo_id valor_sugerido}
UNION ALL FROM ${model_cells fct_vendas fact_sales_full venda_id veiculo_id,concessionaria_id,vendedor_id,cliente_id}
