SELECT *, coalesce(quotient(rows_failed, rows_evaluated, 6), 0) AS fail_rate, rows_failed = 0 AS passed
FROM (SELECT entity, rule_id, rule_type, column_name, severity, count(sound) AS rows_evaluated,
             count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_id)) AS rows_failed
      FROM rule_catalog LEFT JOIN every_verdict USING (entity) GROUP BY ALL)
