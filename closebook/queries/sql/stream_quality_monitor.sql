SELECT *, quotient(rows_failed, rows_evaluated, 6) AS fail_rate
FROM (SELECT left(extract_ts, 7) AS extract_month, rule_id, severity, count(*) AS rows_evaluated,
             count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_id)) AS rows_failed
      FROM (SELECT *, 'claim' AS entity FROM every_claim_row WHERE batch_id IS NULL) JOIN rule_catalog USING (entity)
      GROUP BY ALL)
