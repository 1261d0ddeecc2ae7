-- The definition $1 of the merged fact, over the tables that a daily run leaves.
WITH stored AS ${fact_sales_full},
new_estados AS ${loaded estados estados},
new_cidades AS ${loaded cidades cidades},
new_concessionarias AS ${loaded concessionarias concessionarias},
new_veiculos AS ${loaded veiculos veiculos},
new_vendedores AS ${loaded vendedores source_vendedores},
new_clientes AS ${loaded clientes source_clientes},
new_vendas AS ${loaded vendas source_vendas}
SELECT * FROM (
    WITH estados AS (FROM new_estados),
    cidades AS (FROM new_cidades),
    concessionarias AS (FROM new_concessionarias),
    veiculos AS (FROM new_veiculos),
    vendedores AS (FROM new_vendedores),
    clientes AS (FROM new_clientes),
    vendas AS (FROM new_vendas),
    fresh AS ${fact_sales_full},
    merged AS ${merged_fact stored fresh}
    SELECT * FROM ${$1 merged}
)
