SELECT id_cidades, ${title_case cidade} AS nome_cidade, id_estados,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM cidades
