-- The landing table $1 once all of its feed has been applied.
WITH winners AS (
    SELECT * EXCLUDE (change_id, file_date)
    FROM feed_$1
    QUALIFY row_number() OVER (
        PARTITION BY id_$1 ORDER BY coalesce(data_atualizacao, data_inclusao) DESC, change_id DESC
    ) = 1
),
applied AS ${not_outdated winners $1}
SELECT * FROM $1 ANTI JOIN applied USING (id_$1)
UNION ALL BY NAME
SELECT * FROM applied
