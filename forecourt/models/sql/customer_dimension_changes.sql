WITH landed AS (FROM clientes), incoming AS ${extracted clientes source_clientes}
SELECT DISTINCT cliente_id, attribute, before.value AS old_value, after.value AS new_value
FROM ${customer_attributes landed} AS before
JOIN ${customer_attributes incoming} AS after USING (cliente_id, attribute)
WHERE before.value IS DISTINCT FROM after.value
