SELECT line_of_business, region, posting_period, sum(revenue) AS premium_revenue, sum(expense) AS expenses,
       sum(loss) AS losses_paid, sum(reserve) AS reserves,
       sum(revenue - expense - loss - reserve) AS underwriting_result,
       quotient(sum(loss + reserve), sum(revenue), 4) AS loss_ratio,
       quotient(sum(expense), sum(revenue), 4) AS expense_ratio,
       quotient(sum(loss + reserve + expense), sum(revenue), 4) AS combined_ratio
FROM ledger_by_category WHERE NOT late_arrival GROUP BY line_of_business, region, posting_period
