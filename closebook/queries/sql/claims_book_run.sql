SELECT claim_id, policy_id, insured_name, line_of_business, region, incurred_amount, paid_amount, reserve_amount,
       fraud_score, fraud_flag, litigation_flag, report_lag_days, cause_of_loss, kyc_risk_rating,
       CASE WHEN fraud_score >= 0.75 THEN 'P1' WHEN fraud_score >= 0.55 THEN 'P2' ELSE 'P3' END AS triage_priority
FROM fact_claim WHERE fraud_flag OR litigation_flag OR report_lag_days > 60
