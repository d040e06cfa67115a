SELECT * EXCLUDE (sound, failed_rules) FROM judged_billing WHERE sound
