SELECT (period || '-01')::DATE AS period_month,
       CASE WHEN is_booked THEN 'Booked (posting period)' ELSE 'Restated (origin period)' END AS ledger_view,
       loss_ratio, combined_ratio
FROM monthly_results
WHERE date_diff('month', period_month, (SELECT max(posting_date) FROM late_ledger_post)) <= 36
