-- The fact that a full build gives once the day's sales are loaded.
WITH loaded_sales AS ${load_sales_incremental}
SELECT * FROM (WITH vendas AS (FROM loaded_sales) SELECT * FROM ${fact_sales_full})
