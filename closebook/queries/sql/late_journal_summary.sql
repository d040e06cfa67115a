SELECT batch_id, entry_type, late_type, count(DISTINCT claim_id) AS claims, count(*) AS lines,
       sum(adjustment) AS adjustment, coalesce(sum(adjustment) FILTER (account_code = '5000'), 0) AS loss_adjustment,
       coalesce(sum(adjustment) FILTER (account_code = '5100'), 0) AS reserve_adjustment
FROM late_claims_run GROUP BY ALL
