SELECT batch_id, claim_id, policy_id, extract_ts, incurred_amount, failed_rules
FROM judged_claim WHERE NOT sound AND batch_id IS NOT NULL
