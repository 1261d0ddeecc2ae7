WITH built AS ${fact_sales_full},
streamed AS ${stream_upsert_sales},
of_streamed AS ${fact_of streamed},
merged AS ${merged_fact built of_streamed},
loaded AS (WITH vendas AS (FROM streamed) SELECT * FROM ${load_sales_incremental}),
purged AS (WITH vendas AS (FROM loaded) SELECT * FROM ${purge_deleted_sales}),
of_purged AS ${fact_of purged},
merged_again AS ${merged_fact merged of_purged}
SELECT 1 AS step, * FROM ${sales_figures vendas built built}
UNION ALL SELECT 2, * FROM ${sales_figures streamed built built}
UNION ALL SELECT 3, * FROM ${sales_figures streamed merged built}
UNION ALL SELECT 4, * FROM ${sales_figures loaded merged built}
UNION ALL SELECT 5, * FROM ${sales_figures purged merged built}
UNION ALL SELECT 6, * FROM ${sales_figures purged merged_again built}
UNION ALL SELECT 7, * FROM ${sales_figures purged merged_again merged_again}
