SELECT id_vendas, vendas.id_clientes, data_venda,
       version, cliente, endereco, history.id_concessionarias, valid_from
FROM vendas
LEFT JOIN ${customer_history} AS history
  ON history.id_clientes = vendas.id_clientes
 AND valid_from <= data_venda
 AND data_venda < coalesce(valid_to, TIMESTAMP 'infinity')
