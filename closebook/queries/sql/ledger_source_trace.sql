SELECT account_code, posting_period, source_table, source_system, extract_ts, count(*) AS lines, sum(amount) AS amount
FROM late_ledger_post l
JOIN (SELECT 'raw_policy' AS source_table, '4' AS account_class, policy_id AS id, NULL::VARCHAR AS batch_id,
             source_system, extract_ts
      FROM conform_policy
      UNION ALL SELECT 'raw_policy_fee', '6', fee_id, NULL, source_system, extract_ts FROM conform_policy_fee
      UNION ALL SELECT CASE WHEN batch_id IS NULL THEN 'raw_claim' ELSE 'raw_claim_late' END, '5', claim_id, batch_id,
                       source_system, extract_ts
                FROM judged_claim) s
  ON s.account_class = left(account_code, 1) AND s.id = l.record_id AND s.batch_id IS NOT DISTINCT FROM l.batch_id
GROUP BY ALL
