SELECT again.id_vendas,
       min(earlier.id_vendas) AS original_id,
       count(DISTINCT earlier.id_vendas) AS matches
FROM vendas AS again JOIN vendas AS earlier USING (id_clientes, id_veiculos, valor_pago)
WHERE earlier.id_vendas < again.id_vendas
  AND abs(epoch_us(again.data_venda) - epoch_us(earlier.data_venda)) <= 600000000
GROUP BY again.id_vendas
