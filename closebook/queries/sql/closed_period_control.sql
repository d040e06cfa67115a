SELECT batch_id, month_of(booking_date - INTERVAL 1 MONTH) AS closed_through,
       count(*) FILTER (lines_before > 0) AS balances_before, coalesce(sum(amount_before), 0) AS total_before,
       count(*) FILTER (lines_after > 0) AS balances_after, coalesce(sum(amount_after), 0) AS total_after,
       count(*) FILTER (lines_before <> lines_after) AS changed_balances
FROM (SELECT b.batch_id, b.booking_date, account_code, line_of_business, region, posting_period,
             count(account_code) FILTER (l.batch_id IS DISTINCT FROM b.batch_id) AS lines_before,
             sum(amount) FILTER (l.batch_id IS DISTINCT FROM b.batch_id) AS amount_before,
             count(account_code) AS lines_after, sum(amount) AS amount_after
      FROM late_batches b
      LEFT JOIN late_ledger_post l ON posting_period < booking_month AND coalesce(l.batch_id, '') <= b.batch_id
      GROUP BY ALL)
GROUP BY batch_id, booking_date
