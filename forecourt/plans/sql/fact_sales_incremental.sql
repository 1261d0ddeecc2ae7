WITH stored AS ${fact_sales_full}, fresh AS ${fact_after_load}
SELECT * FROM ${merged_fact stored fresh}
