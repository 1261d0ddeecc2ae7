WITH sales AS (
    SELECT id_vendas, id_clientes, min(file_date) AS sale_file_date
    FROM feed_vendas ANTI JOIN clientes USING (id_clientes)
    WHERE id_clientes IS NOT NULL
    GROUP BY ALL
),
customers AS (
    SELECT id_clientes, min(file_date) AS customer_file_date FROM feed_clientes GROUP BY ALL
)
SELECT *, (customer_file_date - sale_file_date)::INT AS days_waited
FROM sales LEFT JOIN customers USING (id_clientes)
WHERE customer_file_date IS NULL OR customer_file_date > sale_file_date
