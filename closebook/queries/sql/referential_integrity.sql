WITH reference_values AS (
    SELECT 'quote' AS entity, 'party_id' AS column_name, party_id AS id FROM judged_quote
    UNION ALL SELECT 'quote', 'producer_id', producer_id FROM judged_quote
    UNION ALL SELECT 'policy', 'quote_id', quote_id FROM judged_policy
    UNION ALL SELECT 'policy', 'party_id', party_id FROM judged_policy
    UNION ALL SELECT 'policy', 'producer_id', producer_id FROM judged_policy
    UNION ALL SELECT 'policy_fee', 'policy_id', policy_id FROM judged_policy_fee
    UNION ALL SELECT 'billing_transaction', 'policy_id', policy_id FROM judged_billing
    UNION ALL SELECT 'claim', 'policy_id', policy_id FROM judged_claim WHERE batch_id IS NULL
    UNION ALL SELECT 'claim', 'party_id', party_id FROM judged_claim WHERE batch_id IS NULL
    UNION ALL SELECT 'fnol', 'claim_id', claim_id FROM judged_fnol
    UNION ALL SELECT 'reinsurance_contract', 'reinsurer_party_id', reinsurer_party_id FROM judged_treaty)
SELECT k.entity, k.column_name, count(r.entity) AS rows_checked, count(r.entity) - count(id) AS null_refs,
       count(*) FILTER (sound) AS matched, count(*) FILTER (NOT sound) AS parent_quarantined,
       count(id) - count(sound) AS parent_unknown
FROM (VALUES ('quote', 'party_id', 'party'), ('quote', 'producer_id', 'producer'), ('policy', 'quote_id', 'quote'),
             ('policy', 'party_id', 'party'), ('policy', 'producer_id', 'producer'),
             ('policy_fee', 'policy_id', 'policy'), ('billing_transaction', 'policy_id', 'policy'),
             ('claim', 'policy_id', 'policy'), ('claim', 'party_id', 'party'), ('fnol', 'claim_id', 'claim'),
             ('reinsurance_contract', 'reinsurer_party_id', 'party')) k(entity, column_name, parent)
LEFT JOIN reference_values r ON r.entity = k.entity AND r.column_name = k.column_name
LEFT JOIN every_verdict v ON v.entity = k.parent AND v.record_id = r.id
GROUP BY k.entity, k.column_name
