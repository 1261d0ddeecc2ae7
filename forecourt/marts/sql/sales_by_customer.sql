SELECT cliente_id AS id, nome_cliente AS cliente,
       count(venda_id) AS quantidade_vendas,
       sum(valor_venda)::DECIMAL(20, 2) AS faturamento,
       sum(valor_venda)::DOUBLE / count(valor_venda) AS faturamento_medio,
       min(data_venda) AS first_sale,
       max(data_venda) AS last_sale,
       count(DISTINCT fact.concessionaria_id) AS dealerships
FROM ${fact_sales_full} AS fact JOIN ${dim_customers} USING (cliente_id)
GROUP BY ALL
