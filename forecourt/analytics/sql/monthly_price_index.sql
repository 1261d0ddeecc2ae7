WITH RECURSIVE sales AS (
    SELECT id_veiculos, date_trunc('month', data_venda)::TIMESTAMP AS mes_venda, ln(valor_pago) AS y
    FROM vendas
    WHERE id_veiculos IS NOT NULL AND data_venda IS NOT NULL AND valor_pago > 0
),
months(iteration, mes_venda, priced_sales, effect) AS (
    SELECT 0, mes_venda, count(*), 0::DOUBLE FROM sales GROUP BY mes_venda
    UNION ALL
    SELECT iteration + 1, mes_venda, count(*), avg(y - level)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY id_veiculos) AS level
          FROM sales JOIN months USING (mes_venda)
          WHERE iteration < 10)
    GROUP BY iteration, mes_venda
)
SELECT mes_venda, priced_sales, 100 * exp(effect) AS price_index FROM months WHERE iteration = 10
