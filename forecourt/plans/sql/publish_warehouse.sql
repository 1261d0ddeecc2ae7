WITH first_fact AS ${fact_sales_full}
SELECT * REPLACE (revenue::DECIMAL(20, 2) AS revenue)
FROM (
    SELECT 1 AS edition, * FROM ${model_figures first_fact}
    UNION ALL
    SELECT 2 AS edition, * FROM ${after_the_day model_figures}
)
