SELECT line_of_business, sum(revenue) AS premium, sum(loss + reserve) AS claims_cost,
       premium - claims_cost - sum(expense) AS underwriting_result,
       unrounded(claims_cost + sum(expense), premium) AS combined_ratio
FROM ledger_by_category GROUP BY line_of_business
