WITH fact AS ${fact_sales_full},
levels AS (
    SELECT bit_count(grouping(estado_id, cidade_id, concessionaria_id)) AS height,
           estado_id, cidade_id, concessionaria_id,
           count(venda_id) AS quantidade_vendas,
           sum(valor_venda)::DECIMAL(20, 2) AS faturamento,
           sum(valor_venda)::DOUBLE / count(valor_venda) AS faturamento_medio
    FROM ${located_sales fact}
    GROUP BY ROLLUP (estado_id, cidade_id, concessionaria_id)
)
SELECT ['dealership', 'city', 'state', 'total'][child.height + 1] AS level,
       child.* EXCLUDE (height),
       child.faturamento::DOUBLE / nullif(parent.faturamento, 0)::DOUBLE AS share_of_parent
FROM levels AS child
LEFT JOIN levels AS parent
  ON parent.height = child.height + 1
 AND (parent.estado_id IS NULL OR parent.estado_id = child.estado_id)
 AND (parent.cidade_id IS NULL OR parent.cidade_id = child.cidade_id)
