WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, coalesce(data_atualizacao, data_inclusao))
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM feed_vendas)
)
SELECT id_concessionarias AS concessionaria_id, window_start,
       count(*) FILTER (data_atualizacao IS NULL) AS entries,
       count(data_atualizacao) AS corrections
FROM placed
WHERE id_concessionarias IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
