SELECT * FROM ${after_feed vendas}
