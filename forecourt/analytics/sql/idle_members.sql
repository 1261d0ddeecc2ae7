-- The members of the master table $1 without a sale since the start of 2024.
SELECT '$1' AS table_name, id_$1 AS member_id,
       count(vendas.id_$1) AS sales_ever, max(data_venda) AS last_sale
FROM (SELECT DISTINCT id_$1 FROM $1 WHERE id_$1 IS NOT NULL) LEFT JOIN vendas USING (id_$1)
GROUP BY ALL
HAVING last_sale IS NULL OR last_sale < TIMESTAMP '2024-01-01'
