SELECT *, (policy_id IS NOT NULL AND party_id IS NOT NULL AND gross_written_premium > 0) IS TRUE AS sound,
       concat_ws(',',
           CASE WHEN policy_id IS NULL THEN 'NN_policy_id' END,
           CASE WHEN party_id IS NULL THEN 'NN_party_id' END,
           CASE WHEN (gross_written_premium > 0) IS NOT TRUE THEN 'CR001' END,
           CASE WHEN (policy_status IN ('INFORCE', 'EXPIRED', 'RENEWED', 'CANCELLED')) IS NOT TRUE
                THEN 'DQ_policy_status' END) AS failed_rules
FROM (SELECT * REPLACE (iso_day(inception_date) AS inception_date, iso_day(expiry_date) AS expiry_date,
                        finite(sum_insured) AS sum_insured, finite(policy_limit) AS policy_limit,
                        finite(deductible) AS deductible, cents(gross_written_premium) AS gross_written_premium,
                        cents(net_premium) AS net_premium, capitals(policy_status) AS policy_status)
      FROM raw_policy
      QUALIFY policy_id IS NULL OR row_number() OVER (PARTITION BY policy_id ORDER BY extract_ts DESC) = 1)
