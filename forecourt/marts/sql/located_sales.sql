-- The fact rows $1 with the dealership, city and state in which they were sold.
SELECT $1.*, concessionaria, cidade_id, nome_cidade AS cidade, estado_id, nome_estado AS estado
FROM $1
JOIN ${dim_dealerships} USING (concessionaria_id)
JOIN ${dim_cities} USING (cidade_id)
JOIN ${dim_states} USING (estado_id)
