SELECT batch_id, late_type, entry_type, gl_category, line_of_business, origin_period, posting_period, booking_date,
       count(DISTINCT claim_id) AS claims, sum(adjustment) AS adjustment,
       quotient(sum(report_lag_days), count(report_lag_days), 0) AS avg_report_lag_days
FROM late_claims_run GROUP BY ALL
