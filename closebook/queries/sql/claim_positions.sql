SELECT source_ref AS claim_id, account_code, origin_period, sum(amount) AS amount,
       min(line_of_business) AS line_of_business, min(region) AS region, min(currency) AS currency
FROM late_ledger_post WHERE ref_type = 'CLAIM' GROUP BY source_ref, account_code, origin_period
