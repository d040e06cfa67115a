SELECT line_of_business, region, period, count(*) AS policies,
       sum(IF(days = days_so_far, premium, 0))::DECIMAL(26,0) * 0.01 AS written_premium,
       sum(by_end - (2 * premium * (days_so_far - days) + term) // (2 * term))::DECIMAL(26,0) * 0.01 AS earned_premium,
       sum(premium - by_end)::DECIMAL(26,0) * 0.01 AS unearned_premium
FROM (SELECT *, (2 * premium * days_so_far + term) // (2 * term) AS by_end
      FROM (SELECT *, sum(days) OVER (PARTITION BY policy_id ORDER BY period) AS days_so_far
            FROM (SELECT policy_id, line_of_business, region, premium, term, month_of(covered) AS period, count(*) AS days
                  FROM (SELECT *, inception_date + unnest(range(term))::INTEGER AS covered
                        FROM (SELECT *, (gross_written_premium::DECIMAL(28,2) * 100)::HUGEINT AS premium,
                                     greatest(expiry_date - inception_date, 1) AS term
                              FROM conform_policy))
                  GROUP BY ALL)))
GROUP BY line_of_business, region, period
