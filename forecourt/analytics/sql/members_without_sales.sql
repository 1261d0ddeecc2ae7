SELECT * FROM ${idle_members veiculos}
UNION ALL SELECT * FROM ${idle_members concessionarias}
UNION ALL SELECT * FROM ${idle_members vendedores}
UNION ALL SELECT * FROM ${idle_members clientes}
