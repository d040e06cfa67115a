SELECT (origin_period || '-01')::DATE AS origin_month, entry_type, sum(adjustment) AS adjustment
FROM late_claims_run GROUP BY ALL
