WITH sales AS (
    SELECT *, veiculo_id AS id, nome_veiculo AS veiculo
    FROM ${fact_sales_full} JOIN ${dim_vehicles} USING (veiculo_id)
)
SELECT * FROM ${measures sales id,veiculo,tipo,valor_sugerido} ORDER BY faturamento DESC NULLS FIRST
