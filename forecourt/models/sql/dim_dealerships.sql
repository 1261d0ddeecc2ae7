SELECT * RENAME (id_concessionarias AS concessionaria_id, id_cidades AS cidade_id)
FROM ${stage_dealerships}
