SELECT p.producer_id, producer_name, sum(revenue) AS premium, sum(expense) AS expenses,
       sum(loss + reserve) AS claims_cost, sum(revenue - expense - loss - reserve) AS underwriting_result,
       quotient(sum(expense + loss + reserve), sum(revenue), 4) AS combined_ratio
FROM ledger_by_category l
LEFT JOIN late_claim_upsert c ON c.claim_id = l.source_ref
LEFT JOIN conform_policy p ON p.policy_id = CASE WHEN ref_type = 'CLAIM' THEN c.policy_id ELSE source_ref END
LEFT JOIN conform_producer b ON b.producer_id = p.producer_id
GROUP BY p.producer_id, producer_name
