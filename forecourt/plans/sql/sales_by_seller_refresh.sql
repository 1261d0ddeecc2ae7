WITH merged AS ${fact_sales_incremental}
SELECT * FROM ${seller_measures merged} ORDER BY faturamento DESC NULLS FIRST
