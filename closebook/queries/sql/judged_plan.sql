SELECT * REPLACE (cents(planned_amount) AS planned_amount), plan_id IS NOT NULL AS sound,
       CASE WHEN plan_id IS NULL THEN 'NN_plan_id' ELSE '' END AS failed_rules
FROM raw_plan_forecast
QUALIFY plan_id IS NULL OR row_number() OVER (PARTITION BY plan_id ORDER BY extract_ts DESC) = 1
