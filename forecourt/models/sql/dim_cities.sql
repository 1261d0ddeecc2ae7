SELECT * RENAME (id_cidades AS cidade_id, id_estados AS estado_id) FROM ${stage_cities}
