SELECT posting_period, CASE WHEN closed_on IS NULL THEN 'OPEN' ELSE 'CLOSED' END AS status, closed_on
FROM (SELECT *, (SELECT min(booking_date) FROM late_batches WHERE booking_month > posting_period) AS closed_on
      FROM (SELECT posting_period FROM late_ledger_post
            UNION SELECT origin_period FROM late_ledger_post
            UNION SELECT booking_month FROM late_batches))
WHERE posting_period IS NOT NULL
