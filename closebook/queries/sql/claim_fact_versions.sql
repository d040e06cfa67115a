-- The claim fact of every passing row, of the base load and of each batch.
SELECT c.* EXCLUDE (source_system, extract_ts, sound, failed_rules, batch_id, booking_date),
       channel, catastrophe_flag, notified_date, legal_name AS insured_name, kyc_risk_rating,
       claim_status IN ('OPEN', 'REOPENED') AS is_open, year(loss_date)::INTEGER AS accident_year,
       CASE WHEN incurred_amount < 1000000 THEN 'ATTRITIONAL' WHEN incurred_amount < 10000000 THEN 'LARGE'
            ELSE 'SEVERE' END AS severity_band,
       booking_date IS NOT NULL AS late_arrival, booking_date
FROM judged_claim c
LEFT JOIN (SELECT DISTINCT ON (claim_id) * FROM conform_fnol ORDER BY claim_id, notified_date NULLS LAST, fnol_id) n
       ON n.claim_id = c.claim_id
LEFT JOIN conform_party p ON p.party_id = c.party_id
WHERE sound
