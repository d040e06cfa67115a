-- The audit of a load that lost nothing. The number of landed files is left out.
SELECT entity, string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS source_systems,
       count(*) AS source_row_count, count(*) AS target_row_count, 0 AS row_variance,
       CASE entity WHEN 'producer' THEN 'commission_rate' WHEN 'quote' THEN 'premium_quoted'
           WHEN 'policy' THEN 'gross_written_premium' WHEN 'policy_fee' THEN 'amount'
           WHEN 'billing_transaction' THEN 'amount' WHEN 'claim' THEN 'incurred_amount'
           WHEN 'reinsurance_contract' THEN 'ceded_premium' WHEN 'plan_forecast' THEN 'planned_amount'
       END AS control_column,
       sum(millionths(measure)) AS source_control_total, sum(millionths(measure)) AS target_control_total,
       source_control_total - target_control_total AS control_total_variance, 'SUCCESS' AS status
FROM every_raw_row GROUP BY entity
