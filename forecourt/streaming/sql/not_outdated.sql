-- The changes $1 for whose key the landing table $2 has no row that changed later.
SELECT *
FROM $1 AS change
WHERE NOT EXISTS (
    FROM $2 AS landed
    WHERE landed.id_$2 = change.id_$2
      AND coalesce(landed.data_atualizacao, landed.data_inclusao)
          > coalesce(change.data_atualizacao, change.data_inclusao, TIMESTAMP '-infinity')
)
