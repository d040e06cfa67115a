SELECT *, (treaty_id IS NOT NULL AND ceded_share BETWEEN 0 AND 1) IS TRUE AS sound,
       concat_ws(',',
           CASE WHEN treaty_id IS NULL THEN 'NN_treaty_id' END,
           CASE WHEN (ceded_share BETWEEN 0 AND 1) IS NOT TRUE THEN 'DQ_reins_ceded_share' END) AS failed_rules
FROM (SELECT * REPLACE (finite(ceded_share) AS ceded_share, finite(attachment_point) AS attachment_point,
                        finite(treaty_limit) AS treaty_limit, cents(ceded_premium) AS ceded_premium,
                        iso_day(inception_date) AS inception_date)
      FROM raw_reinsurance_contract
      QUALIFY treaty_id IS NULL OR row_number() OVER (PARTITION BY treaty_id ORDER BY extract_ts DESC) = 1)
