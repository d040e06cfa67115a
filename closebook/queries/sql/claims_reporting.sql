SELECT line_of_business, region, claim_status, severity_band, count(*) AS claims, sum(incurred_amount) AS incurred,
       sum(paid_amount) AS paid, sum(reserve_amount) AS reserves,
       quotient(sum(report_lag_days), count(report_lag_days), 1) AS avg_report_lag_days
FROM fact_claim GROUP BY line_of_business, region, claim_status, severity_band
