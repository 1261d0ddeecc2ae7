SELECT * FROM ${loaded vendas source_vendas}
