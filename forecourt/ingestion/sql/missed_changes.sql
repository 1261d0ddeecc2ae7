WITH sales AS ${loaded vendas source_vendas},
customers AS ${loaded clientes source_clientes},
sellers AS ${loaded vendedores source_vendedores}
SELECT *
FROM (SELECT * FROM ${source_differences vendas sales}
      UNION ALL SELECT * FROM ${source_differences clientes customers}
      UNION ALL SELECT * FROM ${source_differences vendedores sellers})
WHERE kind IS NOT NULL
