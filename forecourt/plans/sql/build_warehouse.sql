WITH results AS ${quality_report}
SELECT model, layer,
       CASE layer WHEN 'stage' THEN 'view' WHEN 'facts' THEN 'incremental' ELSE 'table' END
           AS materialized,
       row_count,
       (SELECT count(*) FROM results WHERE results.model = models.model AND NOT passed)
           AS checks_failed
FROM ${model_sizes} AS models
