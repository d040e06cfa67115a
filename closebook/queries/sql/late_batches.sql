SELECT strftime(booking_date, '%Y%m%d') || '_LATE' AS batch_id, booking_date, month_of(booking_date) AS booking_month,
       count(*) AS raw_rows, sum(millionths(incurred_amount)) AS control_total
FROM raw_claim_late GROUP BY booking_date
