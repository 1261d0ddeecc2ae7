WITH fact AS (
    SELECT *, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda FROM ${fact_sales_full}
)
SELECT grouping(mes_venda) = 0 AS by_month,
       grouping(estado_id) = 0 AS by_state,
       grouping(tipo) = 0 AS by_type,
       mes_venda, estado_id, tipo,
       count(venda_id) AS quantidade_vendas,
       sum(valor_venda)::DECIMAL(20, 2) AS faturamento,
       sum(valor_venda)::DOUBLE / count(valor_venda) AS faturamento_medio,
       count(DISTINCT cliente_id) AS buyers
FROM ${located_sales fact} JOIN ${dim_vehicles} USING (veiculo_id)
GROUP BY CUBE (mes_venda, estado_id, tipo)
HAVING count(*) > 0
