WITH fact AS ${fact_sales_full}
SELECT * FROM ${seller_measures fact} ORDER BY faturamento DESC NULLS FIRST
