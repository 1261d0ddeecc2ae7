WITH stored AS ${fact_sales_full},
fresh AS (SELECT *, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda FROM ${fact_after_load})
SELECT * EXCLUDE (cliente_id) REPLACE (valor_venda::DECIMAL(14, 2) AS valor_venda)
FROM ${merged_fact stored fresh}
