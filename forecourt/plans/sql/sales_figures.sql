-- Size and revenue of the landed sales $1, the fact $2 and a monthly mart of the fact $3.
SELECT (SELECT count(*) FROM $1) AS landed_rows,
       (SELECT coalesce(sum(valor_pago), 0)::DECIMAL(22, 3) FROM $1) AS landed_revenue,
       (SELECT count(*) FROM $2) AS fact_rows,
       (SELECT coalesce(sum(valor_venda), 0)::DECIMAL(20, 2) FROM $2) AS fact_revenue,
       (SELECT count(venda_id) FROM $3) AS mart_sales,
       (SELECT coalesce(sum(valor_venda), 0)::DECIMAL(20, 2) FROM $3) AS mart_revenue
