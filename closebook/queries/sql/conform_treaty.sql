SELECT * EXCLUDE (sound, failed_rules) FROM judged_treaty WHERE sound
