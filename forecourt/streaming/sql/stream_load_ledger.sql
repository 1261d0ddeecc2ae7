WITH changes AS (
    SELECT *, coalesce(data_atualizacao, data_inclusao) AS changed, count(*) AS deliveries
    FROM feed_vendas
    GROUP BY ALL
)
SELECT file_date,
       sum(deliveries)::BIGINT AS rows_received,
       count(*) AS changes,
       count(*) FILTER (changed < file_date) AS late_changes,
       count(*) FILTER (changed IS NULL) AS untimed_changes,
       count(*) FILTER (id_veiculos IS NULL OR id_concessionarias IS NULL
                        OR id_vendedores IS NULL OR id_clientes IS NULL) AS null_references,
       max(changed) AS newest_change
FROM changes
GROUP BY file_date
