SELECT * FROM ${guarded_load_summary vendas}
UNION ALL SELECT * FROM ${guarded_load_summary clientes}
UNION ALL SELECT * FROM ${guarded_load_summary vendedores}
