-- The latest row of each key of the landing table $1; ties go to the greatest row.
SELECT DISTINCT ON (id_$1) *
FROM $1
WHERE id_$1 IS NOT NULL
ORDER BY coalesce(data_atualizacao, data_inclusao) DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
