SELECT * EXCLUDE (sound, failed_rules) FROM judged_policy WHERE sound
