-- The outcomes $1 so far, together with those of the layer $2.
WITH judged AS (
    SELECT model, row_count,
           len(reads) = (SELECT count(*) FROM $1 AS done
                         WHERE status = 'passed' AND list_contains(reads, done.model)) AS is_built
    FROM models
    WHERE layer = '$2'
),
built AS (
    SELECT model FROM judged WHERE is_built UNION SELECT model FROM $1 WHERE status <> 'skipped'
),
run AS (
    SELECT * FROM results
    WHERE model IN (FROM built) AND coalesce(parent_model, model) IN (FROM built)
)
SELECT * FROM $1
UNION ALL
SELECT model,
       CASE WHEN NOT is_built THEN 'skipped' WHEN sum(failures) > 0 THEN 'failed' ELSE 'passed' END,
       count(failures),
       count(*) FILTER (failures > 0),
       if(is_built, row_count, NULL)
FROM judged LEFT JOIN run USING (model)
GROUP BY model, is_built, row_count
