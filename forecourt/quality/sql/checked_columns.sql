-- Every checked column, whether it is its model's key, and the dimension that it must be found in.
SELECT model, unnest(names) AS column_name, unnest(names) = names[1] AS is_key,
       unnest(parents) AS parent_model
FROM (VALUES
    ('stg_estados', ['id_estados', 'sigla'], []),
    ('stg_cidades', ['id_cidades', 'id_estados'], []),
    ('stg_concessionarias', ['id_concessionarias', 'id_cidades'], []),
    ('stg_vendedores', ['id_vendedores', 'id_concessionarias'], []),
    ('stg_clientes', ['id_clientes', 'id_concessionarias'], []),
    ('stg_veiculos', ['id_veiculos', 'valor'], []),
    ('stg_vendas',
        ['id_vendas', 'id_veiculos', 'id_concessionarias', 'id_vendedores', 'id_clientes'], []),
    ('dim_estados', ['estado_id', 'sigla'], []),
    ('dim_cidades', ['cidade_id', 'estado_id'], [NULL, 'dim_estados']),
    ('dim_concessionarias', ['concessionaria_id', 'cidade_id'], [NULL, 'dim_cidades']),
    ('dim_vendedores', ['vendedor_id', 'concessionaria_id'], [NULL, 'dim_concessionarias']),
    ('dim_clientes', ['cliente_id', 'concessionaria_id'], [NULL, 'dim_concessionarias']),
    ('dim_veiculos', ['veiculo_id', 'valor_sugerido'], []),
    ('fct_vendas',
        ['venda_id', 'veiculo_id', 'concessionaria_id', 'vendedor_id', 'cliente_id'],
        [NULL, 'dim_veiculos', 'dim_concessionarias', 'dim_vendedores', 'dim_clientes'])
) AS models(model, names, parents)
