WITH fact AS ${fact_sales_full}, sales AS (SELECT *, cidade_id AS id FROM ${located_sales fact})
SELECT * FROM ${measures sales id,cidade}
