-- The stored fact $1 after merging in the recent rows of the freshly derived fact $2.
WITH recent AS (
    SELECT *
    FROM $2
    WHERE venda_id IS NOT NULL
      AND data_atualizacao >= coalesce((SELECT max(data_atualizacao) FROM $1), DATE '1900-01-01')
)
SELECT * FROM $1 ANTI JOIN recent USING (venda_id)
UNION ALL BY NAME
SELECT * FROM recent
