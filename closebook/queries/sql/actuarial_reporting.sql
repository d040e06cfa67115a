SELECT c.line_of_business, accident_year, earned_premium, incurred_losses, paid_losses, outstanding_reserves,
       claim_count, quotient(incurred_losses, earned_premium, 4) AS loss_ratio
FROM (SELECT line_of_business, year(loss_date)::INTEGER AS accident_year, sum(incurred_amount) AS incurred_losses,
             sum(paid_amount) AS paid_losses, sum(reserve_amount) AS outstanding_reserves, count(*) AS claim_count
      FROM conform_claim GROUP BY ALL) c
LEFT JOIN (SELECT line_of_business, year(inception_date) AS written_in, sum(gross_written_premium) AS earned_premium
           FROM conform_policy GROUP BY ALL) p
       ON p.line_of_business = c.line_of_business AND written_in = accident_year
