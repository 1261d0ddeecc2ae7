SELECT * FROM ${first_load_summary estados estados}
UNION ALL SELECT * FROM ${first_load_summary cidades cidades}
UNION ALL SELECT * FROM ${first_load_summary concessionarias concessionarias}
UNION ALL SELECT * FROM ${first_load_summary veiculos veiculos}
UNION ALL SELECT * FROM ${first_load_summary vendedores source_vendedores}
UNION ALL SELECT * FROM ${first_load_summary clientes source_clientes}
UNION ALL SELECT * FROM ${first_load_summary vendas source_vendas}
