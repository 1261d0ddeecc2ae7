WITH stored AS ${fact_sales_full}
SELECT *
FROM (WITH vendedores AS (FROM source_vendedores) SELECT * FROM ${seller_measures stored})
ORDER BY faturamento DESC NULLS FIRST
