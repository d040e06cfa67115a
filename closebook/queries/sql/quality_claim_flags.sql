SELECT claim_id, policy_id, extract_ts, incurred_amount, paid_amount, reserve_amount, failed_rules,
       CASE WHEN sound THEN 'PASS' ELSE 'FAIL' END AS dq_status
FROM judged_claim WHERE batch_id IS NULL
