-- The cleaned attributes of the customer rows $1, one row each.
WITH clientes AS (FROM $1)
SELECT cliente_id,
       unnest(['nome_cliente', 'endereco', 'concessionaria_id']) AS attribute,
       unnest([nome_cliente, endereco, concessionaria_id::VARCHAR]) AS value
FROM ${dim_customers}
