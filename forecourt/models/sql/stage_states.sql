SELECT id_estados, upper(estado) AS estado, upper(sigla) AS sigla,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM estados
