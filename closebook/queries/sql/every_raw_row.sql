SELECT 'party' AS entity, source_system, extract_ts, NULL::DOUBLE AS measure FROM raw_party
UNION ALL SELECT 'producer', source_system, extract_ts, commission_rate FROM raw_producer
UNION ALL SELECT 'quote', source_system, extract_ts, premium_quoted FROM raw_quote
UNION ALL SELECT 'policy', source_system, extract_ts, gross_written_premium FROM raw_policy
UNION ALL SELECT 'policy_fee', source_system, extract_ts, amount FROM raw_policy_fee
UNION ALL SELECT 'billing_transaction', source_system, extract_ts, amount FROM raw_billing_transaction
UNION ALL SELECT 'claim', source_system, extract_ts, incurred_amount FROM raw_claim
UNION ALL SELECT 'fnol', source_system, extract_ts, NULL FROM raw_fnol
UNION ALL SELECT 'reinsurance_contract', source_system, extract_ts, ceded_premium FROM raw_reinsurance_contract
UNION ALL SELECT 'plan_forecast', source_system, extract_ts, planned_amount FROM raw_plan_forecast
