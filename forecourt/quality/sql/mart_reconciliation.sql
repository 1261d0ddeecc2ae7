WITH sales AS MATERIALIZED (
    SELECT *, row_number() OVER () AS sale, coalesce(valor_venda, 0) AS amount FROM ${stage_sales}
),
fact AS (
    SELECT *
    FROM sales
    LEFT JOIN (SELECT id_veiculos FROM veiculos) USING (id_veiculos)
    LEFT JOIN (SELECT id_concessionarias FROM concessionarias) USING (id_concessionarias)
    LEFT JOIN (SELECT id_vendedores FROM vendedores) USING (id_vendedores)
    LEFT JOIN (SELECT id_clientes FROM clientes) USING (id_clientes)
),
entries AS (
    SELECT unnest(['fct_vendas', 'analise_vendas_temporal']) AS model, sale FROM fact
    UNION ALL
    SELECT 'analise_vendas_veiculo', sale FROM fact JOIN veiculos USING (id_veiculos)
    UNION ALL
    SELECT 'analise_vendas_concessionaria', sale
    FROM fact
    JOIN concessionarias USING (id_concessionarias)
    JOIN cidades USING (id_cidades)
    JOIN estados USING (id_estados)
    UNION ALL
    SELECT 'analise_vendas_vendedor', sale
    FROM fact JOIN (FROM vendedores JOIN concessionarias USING (id_concessionarias))
        USING (id_vendedores)
),
models AS (
    SELECT unnest(['fct_vendas', 'analise_vendas_temporal', 'analise_vendas_veiculo',
                   'analise_vendas_concessionaria', 'analise_vendas_vendedor']) AS model
),
counted AS (
    SELECT model, sale, amount, count(entries.sale) AS times
    FROM models LEFT JOIN sales ON true LEFT JOIN entries USING (model, sale)
    GROUP BY ALL
)
SELECT model,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS staged_revenue,
       count(sale) FILTER (times = 0) AS dropped_rows,
       coalesce(sum(amount) FILTER (times = 0), 0)::DECIMAL(20, 2) AS dropped_revenue,
       coalesce(sum(times - 1) FILTER (times > 1), 0)::BIGINT AS extra_rows,
       coalesce(sum((times - 1) * amount) FILTER (times > 1), 0)::DECIMAL(20, 2) AS extra_revenue,
       coalesce(sum(times * amount), 0)::DECIMAL(20, 2) AS model_revenue
FROM counted
GROUP BY model
