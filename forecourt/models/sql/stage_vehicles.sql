SELECT id_veiculos, nome, tipo, ${to_money valor} AS valor,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao, data_inclusao
FROM veiculos
