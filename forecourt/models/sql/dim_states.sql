SELECT * RENAME (id_estados AS estado_id, estado AS nome_estado) FROM ${stage_states}
