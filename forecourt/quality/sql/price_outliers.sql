WITH usual AS (
    SELECT id_veiculos, median((valor_venda * 100)::BIGINT) AS cents
    FROM ${stage_sales}
    GROUP BY id_veiculos
    HAVING count(valor_venda) >= 5 AND cents > 0
)
SELECT id_vendas, id_veiculos, valor_venda, cents / 100 AS median_amount,
       if(valor_venda * 100 < cents, 'low', 'high') AS direction
FROM ${stage_sales} JOIN usual USING (id_veiculos)
WHERE valor_venda * 100 NOT BETWEEN cents / 2 AND cents * 2
