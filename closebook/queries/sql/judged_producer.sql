SELECT *, failed_rules = '' AS sound
FROM (SELECT * EXCLUDE (rounded) REPLACE (rounded AS commission_rate),
             concat_ws(',',
                 CASE WHEN producer_id IS NULL THEN 'NN_producer_id' END,
                 CASE WHEN (rounded BETWEEN 0 AND 1) IS NOT TRUE THEN 'DQ_producer_commission' END) AS failed_rules
      FROM (SELECT *, TRY_CAST(commission_rate::VARCHAR AS DECIMAL(6,3)) AS rounded
            FROM raw_producer
            QUALIFY producer_id IS NULL OR row_number() OVER (PARTITION BY producer_id ORDER BY extract_ts DESC) = 1))
