SELECT table_name, kind, count(*) AS keys_repaired, sum(landed_rows)::BIGINT AS rows_removed
FROM (SELECT * FROM ${source_differences vendas vendas}
      UNION ALL SELECT * FROM ${source_differences clientes clientes}
      UNION ALL SELECT * FROM ${source_differences vendedores vendedores})
WHERE kind IS NOT NULL
GROUP BY ALL
