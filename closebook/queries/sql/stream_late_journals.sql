SELECT claim_id, account_code, origin_period, sum(adjustment) AS adjustment
FROM late_claims_run GROUP BY ALL HAVING sum(adjustment) <> 0
