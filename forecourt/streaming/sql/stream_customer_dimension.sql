WITH current_customers AS ${after_feed clientes}
SELECT * FROM (WITH clientes AS (FROM current_customers) SELECT * FROM ${dim_customers})
