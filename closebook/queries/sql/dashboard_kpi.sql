SELECT sum(revenue) AS premium, sum(loss + reserve) AS claims_cost, sum(expense) AS expenses,
       premium - claims_cost - expenses AS underwriting_result, unrounded(claims_cost, premium) AS loss_ratio,
       unrounded(claims_cost + expenses, premium) AS combined_ratio
FROM ledger_by_category
