-- The base load has a null batch_id.
SELECT * FROM every_claim_row
QUALIFY claim_id IS NULL OR row_number() OVER (PARTITION BY claim_id, batch_id ORDER BY extract_ts DESC) = 1
