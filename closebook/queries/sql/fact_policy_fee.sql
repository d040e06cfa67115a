SELECT f.* EXCLUDE (source_system, extract_ts), line_of_business, region
FROM conform_policy_fee f LEFT JOIN conform_policy p ON p.policy_id = f.policy_id
