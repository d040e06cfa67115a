SELECT *, false AS late_arrival, NULL::VARCHAR AS batch_id FROM gl_detail
UNION ALL
SELECT account_code, claim_id, 'CLAIM', claim_id, account_name, j.gl_category, j.line_of_business, j.region, currency,
       adjustment, CASE WHEN entry_type = 'LATE_ADJ' THEN origin_date ELSE j.booking_date END, posting_period,
       j.origin_period, entry_type,
       concat_ws('-', 'CLAIM', claim_id, account_code, entry_type, posting_period, j.origin_period, batch_id),
       true, batch_id
FROM late_claims_run j
JOIN late_differences d USING (batch_id, claim_id, account_code)
JOIN accounts USING (account_code)
WHERE d.origin_period IS NOT DISTINCT FROM j.origin_period
