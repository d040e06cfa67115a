SELECT 'party' AS entity, party_id AS record_id, source_system, extract_ts, failed_rules, sound FROM judged_party
UNION ALL SELECT 'producer', producer_id, source_system, extract_ts, failed_rules, sound FROM judged_producer
UNION ALL SELECT 'quote', quote_id, source_system, extract_ts, failed_rules, sound FROM judged_quote
UNION ALL SELECT 'policy', policy_id, source_system, extract_ts, failed_rules, sound FROM judged_policy
UNION ALL SELECT 'policy_fee', fee_id, source_system, extract_ts, failed_rules, sound FROM judged_policy_fee
UNION ALL SELECT 'billing_transaction', txn_id, source_system, extract_ts, failed_rules, sound FROM judged_billing
UNION ALL SELECT 'claim', claim_id, source_system, extract_ts, failed_rules, sound FROM judged_claim
          WHERE batch_id IS NULL
UNION ALL SELECT 'fnol', fnol_id, source_system, extract_ts, failed_rules, sound FROM judged_fnol
UNION ALL SELECT 'reinsurance_contract', treaty_id, source_system, extract_ts, failed_rules, sound FROM judged_treaty
UNION ALL SELECT 'plan_forecast', plan_id, source_system, extract_ts, failed_rules, sound FROM judged_plan
