WITH fact AS ${fact_sales_full}, sales AS (SELECT *, estado_id AS id FROM ${located_sales fact})
SELECT * FROM ${measures sales id,estado}
