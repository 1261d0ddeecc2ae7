SELECT * FROM source_vendas ANTI JOIN ${load_sales_incremental} AS landed USING (id_vendas)
