WITH models AS MATERIALIZED ${model_sizes},
results AS MATERIALIZED ${check_failures},
nothing_yet AS (
    SELECT model, '' AS status, 0::BIGINT AS checks_run, 0::BIGINT AS checks_failed, row_count
    FROM models WHERE false
),
with_stages AS MATERIALIZED ${gated_layer nothing_yet stage},
with_dimensions AS MATERIALIZED ${gated_layer with_stages dimensions},
with_fact AS MATERIALIZED ${gated_layer with_dimensions facts}
SELECT * FROM ${gated_layer with_fact analysis}
