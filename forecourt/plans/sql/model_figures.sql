-- The size, revenue and latest change of each stored model, given the fact rows $1.
WITH by_month AS (SELECT *, date_trunc('month', data_venda) AS mes_venda FROM $1),
by_vehicle AS (SELECT * FROM $1 JOIN ${dim_vehicles} USING (veiculo_id))
SELECT 'fct_vendas' AS model, count(*) AS row_count, sum(valor_venda) AS revenue,
       max(data_atualizacao) AS newest_change
FROM $1
UNION ALL SELECT 'dim_estados', count(*), NULL, max(data_atualizacao) FROM ${dim_states}
UNION ALL SELECT 'dim_cidades', count(*), NULL, max(data_atualizacao) FROM ${dim_cities}
UNION ALL SELECT 'dim_concessionarias', count(*), NULL, max(data_atualizacao)
          FROM ${dim_dealerships}
UNION ALL SELECT 'dim_vendedores', count(*), NULL, max(data_atualizacao) FROM ${dim_sellers}
UNION ALL SELECT 'dim_clientes', count(*), NULL, max(data_atualizacao) FROM ${dim_customers}
UNION ALL SELECT 'dim_veiculos', count(*), NULL, max(data_atualizacao) FROM ${dim_vehicles}
UNION ALL SELECT 'analise_vendas_concessionaria', count(*), sum(faturamento), NULL
          FROM ${dealership_measures $1}
UNION ALL SELECT 'analise_vendas_temporal', count(*), sum(faturamento), NULL
          FROM ${measures by_month mes_venda}
UNION ALL SELECT 'analise_vendas_veiculo', count(*), sum(faturamento), NULL
          FROM ${measures by_vehicle veiculo_id,nome_veiculo,tipo,valor_sugerido}
UNION ALL SELECT 'analise_vendas_vendedor', count(*), sum(faturamento), NULL
          FROM ${seller_measures $1}
