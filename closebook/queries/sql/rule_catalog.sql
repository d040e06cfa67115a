SELECT * FROM (VALUES
    ('party', 'NN_party_id', 'NOT_NULL', 'party_id', 'HIGH'),
    ('party', 'CR002', 'NOT_NULL', 'tax_id', 'HIGH'),
    ('party', 'DQ_party_kyc_status', 'IN_SET', 'kyc_status', 'MEDIUM'),
    ('party', 'CR004', 'REGEX', 'email', 'MEDIUM'),
    ('producer', 'NN_producer_id', 'NOT_NULL', 'producer_id', 'HIGH'),
    ('producer', 'DQ_producer_commission', 'RANGE', 'commission_rate', 'HIGH'),
    ('quote', 'NN_quote_id', 'NOT_NULL', 'quote_id', 'HIGH'),
    ('quote', 'NN_party_id', 'NOT_NULL', 'party_id', 'HIGH'),
    ('quote', 'CR005', 'RANGE', 'risk_score', 'MEDIUM'),
    ('quote', 'DQ_quote_premium', 'RANGE', 'premium_quoted', 'HIGH'),
    ('policy', 'NN_policy_id', 'NOT_NULL', 'policy_id', 'HIGH'),
    ('policy', 'NN_party_id', 'NOT_NULL', 'party_id', 'HIGH'),
    ('policy', 'CR001', 'RANGE', 'gross_written_premium', 'HIGH'),
    ('policy', 'DQ_policy_status', 'IN_SET', 'policy_status', 'MEDIUM'),
    ('policy_fee', 'NN_fee_id', 'NOT_NULL', 'fee_id', 'HIGH'),
    ('policy_fee', 'DQ_fee_amount', 'RANGE', 'amount', 'MEDIUM'),
    ('billing_transaction', 'NN_txn_id', 'NOT_NULL', 'txn_id', 'HIGH'),
    ('billing_transaction', 'NN_policy_id', 'NOT_NULL', 'policy_id', 'HIGH'),
    ('claim', 'NN_claim_id', 'NOT_NULL', 'claim_id', 'HIGH'),
    ('claim', 'CR003', 'REFERENTIAL', 'policy_id', 'HIGH'),
    ('claim', 'DQ_claim_incurred', 'RANGE', 'incurred_amount', 'HIGH'),
    ('claim', 'DQ_claim_paid', 'RANGE', 'paid_amount', 'MEDIUM'),
    ('claim', 'DQ_claim_reserve', 'RANGE', 'reserve_amount', 'MEDIUM'),
    ('fnol', 'NN_fnol_id', 'NOT_NULL', 'fnol_id', 'HIGH'),
    ('fnol', 'DQ_fnol_claim_ref', 'REFERENTIAL', 'claim_id', 'HIGH'),
    ('reinsurance_contract', 'NN_treaty_id', 'NOT_NULL', 'treaty_id', 'HIGH'),
    ('reinsurance_contract', 'DQ_reins_ceded_share', 'RANGE', 'ceded_share', 'HIGH'),
    ('plan_forecast', 'NN_plan_id', 'NOT_NULL', 'plan_id', 'HIGH')
) rules(entity, rule_id, rule_type, column_name, severity)
