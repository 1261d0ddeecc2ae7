WITH days AS (
    SELECT file_date AS day, lead(file_date) OVER (ORDER BY file_date) AS next_day
    FROM (SELECT file_date FROM feed_vendas UNION SELECT DATE '0001-01-01')
),
winners AS (
    SELECT *
    FROM days JOIN feed_vendas ON file_date <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, id_vendas
        ORDER BY coalesce(data_atualizacao, data_inclusao) DESC, change_id DESC
    ) = 1
),
applied AS ${not_outdated winners vendas},
states AS (
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT * FROM (FROM days, vendas) ANTI JOIN applied USING (day, id_vendas)
),
signed AS (
    SELECT unnest([day, next_day]) AS file_date, unnest([1, -1]) AS sign,
           id_vendas, data_venda, coalesce(${to_money valor_pago}, 0) AS amount
    FROM states
)
SELECT file_date, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda,
       sum(if(id_vendas IS NULL, 0, sign))::BIGINT AS sales_delta,
       sum(sign * amount)::DECIMAL(20, 2) AS revenue_delta
FROM signed
WHERE file_date IN (SELECT file_date FROM feed_vendas)
GROUP BY ALL
HAVING sales_delta <> 0 OR revenue_delta <> 0
