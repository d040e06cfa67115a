SELECT *, risk_score BETWEEN 1 AND 100 AS dq_ok,
       (quote_id IS NOT NULL AND party_id IS NOT NULL AND premium_quoted >= 0) IS TRUE AS sound,
       concat_ws(',',
           CASE WHEN quote_id IS NULL THEN 'NN_quote_id' END,
           CASE WHEN party_id IS NULL THEN 'NN_party_id' END,
           CASE WHEN (risk_score BETWEEN 1 AND 100) IS NOT TRUE THEN 'CR005' END,
           CASE WHEN (premium_quoted >= 0) IS NOT TRUE THEN 'DQ_quote_premium' END) AS failed_rules
FROM (SELECT * REPLACE (cents(sum_insured) AS sum_insured, finite(requested_limit) AS requested_limit,
                        finite(deductible) AS deductible, finite(tech_price) AS tech_price,
                        cents(premium_quoted) AS premium_quoted, capitals(quote_status) AS quote_status,
                        iso_day(quote_date) AS quote_date)
      FROM raw_quote
      QUALIFY quote_id IS NULL OR row_number() OVER (PARTITION BY quote_id ORDER BY extract_ts DESC) = 1)
