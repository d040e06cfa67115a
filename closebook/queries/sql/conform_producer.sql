SELECT * EXCLUDE (sound, failed_rules) FROM judged_producer WHERE sound
