SELECT table_name,
       rows_after + if(table_name = 'vendas', rows_replaced - rows_loaded, 0) AS rows_at_stop,
       if(table_name = 'vendas', rows_loaded, rows_loaded_again) AS rows_loaded,
       rows_after
FROM ${load_summaries}
