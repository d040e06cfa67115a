SELECT * EXCLUDE (sound, failed_rules) FROM judged_plan WHERE sound
