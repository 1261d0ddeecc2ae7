SELECT id_concessionarias, ${title_case concessionaria} AS concessionaria, id_cidades,
       data_inclusao, coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM concessionarias
