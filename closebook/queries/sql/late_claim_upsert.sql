SELECT * EXCLUDE (sound, failed_rules, batch_id, booking_date), booking_date IS NOT NULL AS late_arrival, booking_date
FROM judged_claim WHERE sound
-- late_arrival leads the order because DuckDB can pick the wrong row when the only sort key is null.
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY late_arrival DESC, booking_date DESC) = 1
