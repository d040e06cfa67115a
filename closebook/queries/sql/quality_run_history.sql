SELECT * EXCLUDE (batch_id), coalesce(quotient(rows_failed, rows_evaluated, 6), 0) AS fail_rate,
       rows_failed = 0 AS passed, batch_id IS NOT DISTINCT FROM max(batch_id) OVER () AS is_latest
FROM (SELECT runs.batch_id, coalesce(runs.batch_id, 'BASE') AS run_id, rule_id, severity,
             count(sound) AS rows_evaluated,
             count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_id)) AS rows_failed
      FROM (SELECT 'claim' AS entity, batch_id FROM late_batches UNION ALL SELECT 'claim', NULL) runs
      JOIN rule_catalog USING (entity)
      LEFT JOIN judged_claim c ON c.batch_id IS NOT DISTINCT FROM runs.batch_id
      GROUP BY ALL)
