WITH sales AS (
    SELECT *, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda FROM ${fact_sales_full}
)
SELECT * FROM ${measures sales mes_venda} ORDER BY mes_venda NULLS LAST
