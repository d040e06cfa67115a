SELECT is_booked, period, sum(revenue) AS premium, sum(loss + reserve) AS claims_cost,
       unrounded(claims_cost, premium) AS loss_ratio,
       unrounded(sum(loss + reserve + expense), premium) AS combined_ratio
FROM (SELECT true AS is_booked, posting_period AS period, * FROM ledger_by_category
      UNION ALL SELECT false, origin_period, * FROM ledger_by_category)
WHERE period IS NOT NULL GROUP BY is_booked, period
