SELECT * EXCLUDE (sound, failed_rules) FROM judged_quote WHERE sound
