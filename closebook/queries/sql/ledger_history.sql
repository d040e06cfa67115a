SELECT (row_number() OVER versions - 1)::INTEGER AS version, batch_id,
       CASE WHEN batch_id IS NULL THEN 'LOAD' ELSE 'APPEND' END AS operation,
       lines_added, (sum(lines_added) OVER versions)::BIGINT AS total_lines,
       claim_cost_added, sum(claim_cost_added) OVER versions AS claim_cost
FROM (SELECT v.batch_id, count(account_code) AS lines_added,
             coalesce(sum(amount) FILTER (ref_type = 'CLAIM'), 0) AS claim_cost_added
      FROM (SELECT batch_id FROM late_batches UNION ALL SELECT NULL) v
      LEFT JOIN late_ledger_post l ON l.batch_id IS NOT DISTINCT FROM v.batch_id
      GROUP BY v.batch_id)
WINDOW versions AS (ORDER BY batch_id NULLS FIRST)
