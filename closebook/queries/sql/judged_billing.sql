SELECT * REPLACE (cents(amount) AS amount, iso_day(txn_date) AS txn_date),
       txn_id IS NOT NULL AND policy_id IS NOT NULL AS sound,
       concat_ws(',',
           CASE WHEN txn_id IS NULL THEN 'NN_txn_id' END,
           CASE WHEN policy_id IS NULL THEN 'NN_policy_id' END) AS failed_rules
FROM raw_billing_transaction
QUALIFY txn_id IS NULL OR row_number() OVER (PARTITION BY txn_id ORDER BY extract_ts DESC) = 1
