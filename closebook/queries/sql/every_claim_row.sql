-- All versions of the base load and of the late batches, converted and judged.
SELECT * EXCLUDE (known_policy), (report_date - loss_date)::INTEGER AS report_lag_days,
       strftime(booking_date, '%Y%m%d') || '_LATE' AS batch_id,
       (claim_id IS NOT NULL AND known_policy AND incurred_amount >= 0) IS TRUE AS sound,
       concat_ws(',',
           CASE WHEN claim_id IS NULL THEN 'NN_claim_id' END,
           CASE WHEN NOT known_policy THEN 'CR003' END,
           CASE WHEN (incurred_amount >= 0) IS NOT TRUE THEN 'DQ_claim_incurred' END,
           CASE WHEN (paid_amount >= 0) IS NOT TRUE THEN 'DQ_claim_paid' END,
           CASE WHEN (reserve_amount >= 0) IS NOT TRUE THEN 'DQ_claim_reserve' END) AS failed_rules
FROM (SELECT * REPLACE (iso_day(loss_date) AS loss_date, iso_day(report_date) AS report_date,
                        capitals(claim_status) AS claim_status, cents(incurred_amount) AS incurred_amount,
                        cents(paid_amount) AS paid_amount, cents(reserve_amount) AS reserve_amount,
                        finite(fraud_score) AS fraud_score),
             policy_id IS NULL OR policy_id IN (SELECT policy_id FROM conform_policy) AS known_policy
      FROM (SELECT * FROM raw_claim UNION ALL BY NAME SELECT * FROM raw_claim_late))
