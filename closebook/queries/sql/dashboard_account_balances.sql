SELECT account_code, account_name, gl_category, sum(amount) AS balance, count(*) AS postings
FROM late_ledger_post GROUP BY ALL
