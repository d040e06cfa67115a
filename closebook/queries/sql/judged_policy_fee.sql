SELECT *, fee_id IS NOT NULL AS sound,
       concat_ws(',',
           CASE WHEN fee_id IS NULL THEN 'NN_fee_id' END,
           CASE WHEN (amount >= 0) IS NOT TRUE THEN 'DQ_fee_amount' END) AS failed_rules
FROM (SELECT * REPLACE (cents(amount) AS amount, iso_day(billed_date) AS billed_date)
      FROM raw_policy_fee
      QUALIFY fee_id IS NULL OR row_number() OVER (PARTITION BY fee_id ORDER BY extract_ts DESC) = 1)
