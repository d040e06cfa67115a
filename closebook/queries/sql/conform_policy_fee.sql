SELECT * EXCLUDE (sound, failed_rules) FROM judged_policy_fee WHERE sound
