-- Sales count, revenue and average amount of the fact rows $1, per combination of the columns $2.
SELECT $2,
       count(venda_id) AS quantidade_vendas,
       sum(valor_venda)::DECIMAL(20, 2) AS faturamento,
       sum(valor_venda)::DOUBLE / count(valor_venda) AS faturamento_medio
FROM $1
GROUP BY ALL
