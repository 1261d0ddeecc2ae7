WITH states AS (SELECT * FROM ${latest_rows estados} WHERE sigla IS NOT NULL),
cities AS (SELECT * FROM ${latest_rows cidades} SEMI JOIN states USING (id_estados)),
dealerships AS (SELECT * FROM ${latest_rows concessionarias} SEMI JOIN cities USING (id_cidades)),
sellers AS (FROM ${latest_rows vendedores} SEMI JOIN dealerships USING (id_concessionarias)),
customers AS (FROM ${latest_rows clientes} SEMI JOIN dealerships USING (id_concessionarias)),
vehicles AS (SELECT * FROM ${latest_rows veiculos} WHERE valor IS NOT NULL),
trusted_sales AS (
    SELECT *
    FROM ${latest_rows vendas}
    SEMI JOIN vehicles USING (id_veiculos)
    SEMI JOIN dealerships USING (id_concessionarias)
    SEMI JOIN sellers USING (id_vendedores)
    SEMI JOIN customers USING (id_clientes)
)
SELECT * FROM (
    WITH estados AS (FROM states),
    cidades AS (FROM cities),
    concessionarias AS (FROM dealerships),
    vendedores AS (FROM sellers),
    clientes AS (FROM customers),
    veiculos AS (FROM vehicles),
    vendas AS (FROM trusted_sales)
    SELECT model, layer, row_count, 'passed' AS status FROM ${model_sizes}
)
