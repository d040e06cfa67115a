SELECT line_of_business, period, metric, coalesce(sum(planned_amount), 0) AS planned,
       coalesce(sum(amount), 0) AS actual, actual - planned AS variance
FROM (SELECT line_of_business, period, metric, planned_amount FROM conform_plan
      WHERE metric IN ('GWP', 'LOSS', 'EXPENSE')
      UNION ALL BY NAME
      SELECT line_of_business, posting_period AS period, amount,
             CASE gl_category WHEN 'REVENUE' THEN 'GWP' WHEN 'RESERVE' THEN 'LOSS' ELSE gl_category END AS metric
      FROM late_ledger_post)
GROUP BY line_of_business, period, metric
