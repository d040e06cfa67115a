SELECT * EXCLUDE (sound, failed_rules, batch_id, booking_date) FROM judged_claim WHERE sound AND batch_id IS NULL
