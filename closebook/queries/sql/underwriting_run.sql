SELECT line_of_business, region, quotes, bound, quotient(risk, risks, 1) AS avg_risk_score,
       quotient(adequacy, adequacies, 3) AS avg_price_adequacy, bound_premium, quotient(bound, quotes, 3) AS hit_ratio
FROM (SELECT line_of_business, region, count(*) AS quotes, count(*) FILTER (is_bound) AS bound,
             sum(risk_score) AS risk, count(risk_score) AS risks, sum(billionths(price_adequacy)) AS adequacy,
             count(price_adequacy) AS adequacies, sum(premium_quoted) FILTER (is_bound) AS bound_premium
      FROM fact_quote GROUP BY ALL)
