SELECT * EXCLUDE (sound, failed_rules) FROM judged_fnol WHERE sound
