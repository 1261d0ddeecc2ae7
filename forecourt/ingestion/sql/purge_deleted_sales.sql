SELECT * FROM vendas WHERE id_vendas IS NULL OR id_vendas IN (SELECT id_vendas FROM source_vendas)
