SELECT status, count(*) AS periods, min(posting_period) AS first_period, max(posting_period) AS last_period
FROM period_close GROUP BY status
