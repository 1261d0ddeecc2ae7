-- The dealership mart of the fact rows $1.
WITH sales AS (SELECT *, concessionaria_id AS id FROM ${located_sales $1})
SELECT * FROM ${measures sales id,concessionaria,cidade,estado}
