SELECT account_code, record_id, ref_type, source_ref, account_name, gl_category, line_of_business, region,
       coalesce(currency, 'USD') AS currency, amount, posting_date, month_of(posting_date) AS posting_period,
       month_of(posting_date) AS origin_period, 'ORIGINAL' AS entry_type,
       concat_ws('-', ref_type, source_ref, account_code, 'ORIGINAL', month_of(posting_date)) AS gl_id
FROM (SELECT '4000' AS account_code, policy_id AS record_id, 'POLICY' AS ref_type, policy_id AS source_ref,
             line_of_business, region, currency, gross_written_premium AS amount, inception_date AS posting_date
      FROM conform_policy
      UNION ALL
      SELECT '6100', fee_id, 'POLICY', policy_id, line_of_business, region, currency, amount, billed_date
      FROM fact_policy_fee WHERE fee_type = 'BROKER_COMMISSION'
      UNION ALL
      SELECT '6200', fee_id, 'POLICY', policy_id, line_of_business, region, currency, amount, billed_date
      FROM fact_policy_fee WHERE fee_type IN ('TAX', 'SURCHARGE', 'POLICY_FEE')
      UNION ALL
      SELECT '5000', claim_id, 'CLAIM', claim_id, line_of_business, region, currency, paid_amount, loss_date
      FROM conform_claim WHERE paid_amount > 0
      UNION ALL
      SELECT '5100', claim_id, 'CLAIM', claim_id, line_of_business, region, currency, reserve_amount, report_date
      FROM conform_claim WHERE reserve_amount > 0)
JOIN accounts USING (account_code)
