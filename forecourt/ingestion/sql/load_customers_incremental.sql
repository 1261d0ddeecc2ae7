SELECT * FROM ${loaded clientes source_clientes}
