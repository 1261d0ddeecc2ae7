-- Every model with its layer, the models that it reads, and its number of rows.
SELECT * FROM (VALUES
    ('stg_estados', 'stage', [], (SELECT count(*) FROM estados)),
    ('stg_cidades', 'stage', [], (SELECT count(*) FROM cidades)),
    ('stg_concessionarias', 'stage', [], (SELECT count(*) FROM concessionarias)),
    ('stg_vendedores', 'stage', [], (SELECT count(*) FROM vendedores)),
    ('stg_clientes', 'stage', [], (SELECT count(*) FROM clientes)),
    ('stg_veiculos', 'stage', [], (SELECT count(*) FROM veiculos)),
    ('stg_vendas', 'stage', [], (SELECT count(*) FROM vendas)),
    ('dim_estados', 'dimensions', ['stg_estados'], (SELECT count(*) FROM estados)),
    ('dim_cidades', 'dimensions', ['stg_cidades'], (SELECT count(*) FROM cidades)),
    ('dim_concessionarias', 'dimensions', ['stg_concessionarias'],
        (SELECT count(*) FROM concessionarias)),
    ('dim_vendedores', 'dimensions', ['stg_vendedores'], (SELECT count(*) FROM vendedores)),
    ('dim_clientes', 'dimensions', ['stg_clientes'], (SELECT count(*) FROM clientes)),
    ('dim_veiculos', 'dimensions', ['stg_veiculos'], (SELECT count(*) FROM veiculos)),
    ('fct_vendas', 'facts',
        ['stg_vendas', 'dim_veiculos', 'dim_concessionarias', 'dim_vendedores', 'dim_clientes'],
        (SELECT count(*) FROM ${fact_sales_full})),
    ('analise_vendas_concessionaria', 'analysis',
        ['fct_vendas', 'dim_concessionarias', 'dim_cidades', 'dim_estados'],
        (SELECT count(*) FROM ${sales_by_dealership})),
    ('analise_vendas_temporal', 'analysis', ['fct_vendas'],
        (SELECT count(*) FROM ${sales_by_month})),
    ('analise_vendas_veiculo', 'analysis', ['fct_vendas', 'dim_veiculos'],
        (SELECT count(*) FROM ${sales_by_vehicle})),
    ('analise_vendas_vendedor', 'analysis', ['fct_vendas', 'dim_vendedores', 'dim_concessionarias'],
        (SELECT count(*) FROM ${sales_by_seller}))
) AS models(model, layer, reads, row_count)
