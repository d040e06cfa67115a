SELECT line_of_business, region, triage_priority, count(*) AS flagged_claims,
       count(*) FILTER (fraud_flag) AS fraud_flagged, count(*) FILTER (litigation_flag) AS litigated,
       quotient(sum(score), count(score), 3) AS avg_fraud_score, sum(incurred_amount) AS incurred_at_risk
FROM (SELECT *, billionths(fraud_score) AS score FROM claims_book_run)
GROUP BY line_of_business, region, triage_priority
