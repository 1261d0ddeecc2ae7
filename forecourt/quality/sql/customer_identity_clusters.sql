WITH RECURSIVE cleaned AS (
    SELECT DISTINCT id_clientes AS id, id_concessionarias,
           ${comparable_text cliente} AS name, ${comparable_text endereco} AS address
    FROM clientes
    WHERE id_clientes IS NOT NULL
),
links AS (
    SELECT DISTINCT one.id, other.id AS other
    FROM cleaned AS one JOIN cleaned AS other USING (name)
    WHERE one.address = other.address OR one.id_concessionarias = other.id_concessionarias
),
reached(start, id) AS (
    SELECT id, id FROM cleaned
    UNION
    SELECT start, other FROM reached JOIN links USING (id)
)
SELECT start AS cliente_id, min(id) AS cluster_id, count(DISTINCT id) AS cluster_size
FROM reached
GROUP BY start
