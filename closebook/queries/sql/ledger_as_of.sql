SELECT account_code, posting_period, sum(amount) AS balance, count(*) AS posting_count
FROM late_ledger_post WHERE batch_id IS NULL OR batch_id < (SELECT max(batch_id) FROM late_batches) GROUP BY ALL
