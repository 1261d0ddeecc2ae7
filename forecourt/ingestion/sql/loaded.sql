-- The landing table $1 after a load from the source $2.
WITH batch AS ${extracted $1 $2}
SELECT * FROM $1 ANTI JOIN batch USING (id_$1)
UNION ALL BY NAME
SELECT * FROM batch
