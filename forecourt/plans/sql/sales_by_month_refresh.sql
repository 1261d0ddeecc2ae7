WITH stored AS ${fact_sales_full},
fresh AS (SELECT *, true AS is_fresh FROM ${fact_after_load}),
merged AS ${merged_fact stored fresh},
touched AS (
    SELECT date_trunc('month', data_venda) AS month FROM merged WHERE is_fresh
    UNION
    SELECT date_trunc('month', data_venda)
    FROM stored
    WHERE venda_id IN (SELECT venda_id FROM merged WHERE is_fresh)
),
sales AS (SELECT *, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda FROM merged)
SELECT *, EXISTS (FROM touched WHERE month IS NOT DISTINCT FROM mes_venda) AS refreshed
FROM ${measures sales mes_venda}
