SELECT ledger_view, period, sum(loss + reserve) AS losses,
       quotient(sum(loss + reserve), sum(revenue), 4) AS loss_ratio,
       quotient(sum(loss + reserve + expense), sum(revenue), 4) AS combined_ratio
FROM (SELECT 'booked' AS ledger_view, posting_period AS period, * FROM ledger_by_category
      UNION ALL SELECT 'restated', origin_period, * FROM ledger_by_category)
WHERE period IS NOT NULL GROUP BY ledger_view, period
