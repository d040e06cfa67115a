WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY measure, id ORDER BY extract_ts DESC) AS age
    FROM (SELECT 'premium' AS measure, 'policy' AS entity, 'REVENUE' AS gl_category, policy_id AS id, extract_ts,
                 gross_written_premium AS raw_amount
          FROM raw_policy
          UNION ALL SELECT 'fees', 'policy_fee', 'EXPENSE', fee_id, extract_ts, amount FROM raw_policy_fee
          UNION ALL SELECT 'paid', 'claim', 'LOSS', claim_id, extract_ts, paid_amount FROM raw_claim
          UNION ALL SELECT 'reserve', 'claim', 'RESERVE', claim_id, extract_ts, reserve_amount FROM raw_claim))
SELECT measure,
       CASE WHEN id IS NULL THEN 'QUARANTINED' WHEN age > 1 THEN 'SUPERSEDED' WHEN NOT sound THEN 'QUARANTINED'
            WHEN g.record_id IS NULL THEN 'NOT_POSTED' ELSE 'POSTED' END AS bucket,
       count(*) AS row_count, sum(cents(raw_amount)) AS amount
FROM versions r
LEFT JOIN every_verdict v ON v.entity = r.entity AND v.record_id = r.id
LEFT JOIN gl_detail g ON g.gl_category = r.gl_category AND g.record_id = r.id
GROUP BY ALL
