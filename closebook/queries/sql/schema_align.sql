SELECT claim_id, booking_date, policy_id, claim_status, iso_day(loss_date) AS loss_date,
       cents(incurred_amount) AS incurred_amount, cents(paid_amount) AS paid_amount,
       cents(reserve_amount) AS reserve_amount, NULL::INTEGER AS report_lag_days, litigation_flag,
       NULL::BOOLEAN AS late_arrival, extract_ts
FROM raw_claim_late
