SELECT id_vendedores, ${title_case nome} AS nome_vendedor, id_concessionarias,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM vendedores
