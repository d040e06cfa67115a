SELECT account_code, origin_period, sum(wanted) AS required, sum(held) AS booked, sum(wanted - held) AS difference,
       count(*) FILTER (wanted <> held) AS mismatched_claims
FROM (SELECT coalesce(r.account_code, b.account_code) AS account_code,
             coalesce(r.origin_period, b.origin_period) AS origin_period,
             coalesce(r.amount, 0) AS wanted, coalesce(b.amount, 0) AS held
      FROM (SELECT claim_id, '5000' AS account_code, month_of(loss_date) AS origin_period, paid_amount AS amount
            FROM late_claim_upsert
            UNION ALL SELECT claim_id, '5100', month_of(report_date), reserve_amount FROM late_claim_upsert) r
      FULL JOIN claim_positions b
        ON b.claim_id = r.claim_id AND b.account_code = r.account_code
       AND b.origin_period IS NOT DISTINCT FROM r.origin_period)
GROUP BY ALL
