SELECT claim_id, account_code, month_of(origin_date) AS origin_period, origin_date, coalesce(stated, 0) AS amount,
       line_of_business, region, coalesce(currency, 'USD') AS currency, batch_id
FROM (SELECT *, '5000' AS account_code, loss_date AS origin_date, paid_amount AS stated FROM judged_claim
      UNION ALL SELECT *, '5100', report_date, reserve_amount FROM judged_claim)
WHERE sound AND batch_id IS NOT NULL
