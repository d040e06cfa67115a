SELECT * EXCLUDE (sound, failed_rules) FROM judged_party WHERE sound
