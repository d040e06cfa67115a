SELECT account_code, line_of_business, region, origin_period, account_name, gl_category,
       sum(amount) AS balance, count(*) AS posting_count
FROM late_ledger_post GROUP BY ALL
