SELECT *, failed_rules = '' AS sound
FROM (SELECT * REPLACE (iso_day(notified_date) AS notified_date),
             concat_ws(',',
                 CASE WHEN fnol_id IS NULL THEN 'NN_fnol_id' END,
                 CASE WHEN claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM conform_claim)
                      THEN 'DQ_fnol_claim_ref' END) AS failed_rules
      FROM raw_fnol
      QUALIFY fnol_id IS NULL OR row_number() OVER (PARTITION BY fnol_id ORDER BY extract_ts DESC) = 1)
