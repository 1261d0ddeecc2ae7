WITH before AS ${fact_sales_incremental},
after AS ${fact_after_load},
differing AS ((FROM before EXCEPT ALL FROM after) UNION ALL (FROM after EXCEPT ALL FROM before))
SELECT venda_id,
       count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old) AS rows_after,
       (sum(valor_venda) FILTER (is_old))::DECIMAL(20, 2) AS valor_before,
       (sum(valor_venda) FILTER (NOT is_old))::DECIMAL(20, 2) AS valor_after
FROM (SELECT *, true AS is_old FROM before UNION ALL SELECT *, false FROM after)
WHERE venda_id IN (SELECT venda_id FROM differing)
GROUP BY venda_id
