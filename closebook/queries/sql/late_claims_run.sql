SELECT batch_id, claim_id, account_code, origin_period, booking_date,
       CASE WHEN claim_id LIKE 'CLM9%' THEN 'LATE_REPORTED' ELSE 'DEVELOPMENT' END AS late_type,
       gl_category, line_of_business, region,
       CASE WHEN origin_period < month_of(booking_date) THEN month_of(booking_date) ELSE origin_period
       END AS posting_period,
       CASE WHEN origin_period < month_of(booking_date) THEN 'PRIOR_PERIOD_ADJ' ELSE 'LATE_ADJ' END AS entry_type,
       previously_booked, now_required, now_required - previously_booked AS adjustment, report_lag_days
FROM late_differences JOIN accounts USING (account_code)
