SELECT * RENAME (id_vendedores AS vendedor_id, id_concessionarias AS concessionaria_id)
FROM ${stage_sellers}
