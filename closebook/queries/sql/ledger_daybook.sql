SELECT booking_date, account_code, entry_type, posting_period, status AS period_status, count(*) AS lines,
       sum(amount) AS amount, IF(booking_date IS NULL, NULL, coalesce(max(so_far), 0)) AS account_balance
FROM (SELECT *, sum(amount) OVER (PARTITION BY account_code ORDER BY booking_date NULLS LAST) AS so_far
      FROM (SELECT account_code, entry_type, posting_period, amount,
                   IF(late_arrival, b.booking_date, posting_date) AS booking_date
            FROM late_ledger_post LEFT JOIN late_batches b USING (batch_id)))
LEFT JOIN period_close USING (posting_period)
GROUP BY booking_date, account_code, entry_type, posting_period, status
