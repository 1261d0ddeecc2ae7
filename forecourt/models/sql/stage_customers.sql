SELECT id_clientes, ${title_case cliente} AS cliente, trim(endereco, ' ') AS endereco,
       id_concessionarias,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM clientes
