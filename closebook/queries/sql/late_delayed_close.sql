SELECT * EXCLUDE (is_closed)
         REPLACE (CASE WHEN is_closed THEN month_of(booking_date) ELSE origin_period END AS posting_period,
                  CASE WHEN is_closed THEN 'PRIOR_PERIOD_ADJ' ELSE 'LATE_ADJ' END AS entry_type)
FROM (SELECT *, origin_period <= month_of(booking_date - INTERVAL 4 MONTH) AS is_closed FROM late_claims_run)
