SELECT estado_id, id_veiculos AS veiculo_id,
       rank() OVER (PARTITION BY estado_id ORDER BY count(*) DESC)::INT AS place,
       count(*) AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY estado_id) AS share
FROM vendas JOIN ${dealership_states} USING (id_concessionarias)
WHERE id_vendas IS NOT NULL AND id_veiculos IS NOT NULL
GROUP BY estado_id, id_veiculos
QUALIFY place <= 5
