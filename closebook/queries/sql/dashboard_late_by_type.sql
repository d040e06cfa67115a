SELECT late_type, gl_category, sum(adjustment) AS adjustment, count(DISTINCT claim_id) AS claims
FROM late_claims_run GROUP BY ALL
