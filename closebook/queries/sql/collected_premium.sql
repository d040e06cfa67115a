SELECT policy_id, count(*) AS transactions, sum(amount) AS collected_premium
FROM conform_billing WHERE txn_type IN ('PREMIUM', 'INSTALLMENT') AND status = 'SETTLED' GROUP BY policy_id
