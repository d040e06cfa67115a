SELECT *, (sum(claims) OVER emerged)::BIGINT AS cumulative_claims, sum(incurred) OVER emerged AS cumulative_incurred
FROM (SELECT line_of_business, year(loss_date)::INTEGER AS accident_year,
             greatest(date_diff('year', loss_date, report_date), 0)::INTEGER AS development_year,
             count(*) AS claims, sum(incurred_amount) AS incurred,
             coalesce(sum(incurred_amount) FILTER (claim_id LIKE 'CLM9%'), 0) AS late_reported_incurred
      FROM late_claim_upsert WHERE report_lag_days IS NOT NULL GROUP BY ALL)
WINDOW emerged AS (PARTITION BY line_of_business, accident_year ORDER BY development_year)
