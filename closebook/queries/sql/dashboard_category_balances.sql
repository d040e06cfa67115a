SELECT (posting_period || '-01')::DATE AS period_month, gl_category, sum(amount) AS balance
FROM late_ledger_post
WHERE date_diff('month', posting_date, (SELECT max(posting_date) FROM late_ledger_post)) <= 24 GROUP BY ALL
