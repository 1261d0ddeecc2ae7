WITH images AS (
    SELECT id_clientes, cliente, endereco, id_concessionarias,
           coalesce(data_atualizacao, data_inclusao) AS valid_from
    FROM (FROM clientes UNION ALL BY NAME FROM feed_clientes)
    WHERE id_clientes IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_clientes, valid_from
        ORDER BY change_id DESC, cliente DESC, endereco DESC, id_concessionarias DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM images
    WINDOW by_time AS (PARTITION BY id_clientes ORDER BY valid_from)
    QUALIFY row_number() OVER by_time = 1
         OR cliente IS DISTINCT FROM lag(cliente) OVER by_time
         OR endereco IS DISTINCT FROM lag(endereco) OVER by_time
         OR id_concessionarias IS DISTINCT FROM lag(id_concessionarias) OVER by_time
)
SELECT id_clientes, (row_number() OVER by_time)::INT AS version,
       cliente, endereco, id_concessionarias,
       valid_from, lead(valid_from) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY id_clientes ORDER BY valid_from)
