SELECT account_code, line_of_business, region, posting_period, account_name, gl_category,
       sum(amount) AS balance, count(*) AS posting_count
FROM gl_detail GROUP BY ALL
