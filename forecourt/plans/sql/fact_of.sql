-- The fact that a full build makes of the landed sales $1.
WITH vendas AS (FROM $1) SELECT * FROM ${fact_sales_full}
