SELECT p.* EXCLUDE (source_system, extract_ts), legal_name AS insured_name, producer_name, producer_type,
       policy_status = 'INFORCE' AS is_inforce, year(inception_date)::INTEGER AS policy_year
FROM conform_policy p
LEFT JOIN conform_party i ON i.party_id = p.party_id
LEFT JOIN conform_producer b ON b.producer_id = p.producer_id
