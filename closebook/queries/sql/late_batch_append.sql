SELECT batch_id, booking_date, raw_rows AS source_row_count, raw_rows AS target_row_count,
       control_total AS source_control_total, control_total AS target_control_total, 'SUCCESS' AS status,
       ((SELECT count(*) FROM raw_claim) + sum(raw_rows) OVER (ORDER BY booking_date))::BIGINT AS raw_rows_after
FROM late_batches
