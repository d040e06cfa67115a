SELECT account_code, line_of_business, region, posting_period, currency, account_name, gl_category,
       sum(amount) AS balance, count(*) AS posting_count
FROM late_ledger_post GROUP BY ALL
