-- The seller mart of the fact rows $1.
WITH sellers AS (
    SELECT vendedor_id AS id, nome_vendedor AS vendedor, concessionaria
    FROM ${dim_sellers} JOIN ${dim_dealerships} USING (concessionaria_id)
),
sales AS (SELECT * FROM $1 JOIN sellers ON id = vendedor_id)
SELECT * FROM ${measures sales id,vendedor,concessionaria}
