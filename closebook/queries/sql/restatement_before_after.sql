WITH viewed AS (
    SELECT 'booked' AS ledger_view, posting_period AS period, * FROM ledger_by_category
    UNION ALL SELECT 'restated', origin_period, * FROM ledger_by_category),
figures AS (
    SELECT t.batch_id, ledger_view, period, sum(revenue) AS premium, sum(expense) AS expenses,
           coalesce(sum(loss + reserve) FILTER (l.batch_id IS DISTINCT FROM t.batch_id), 0) AS losses_before,
           sum(loss + reserve) AS losses_after
    FROM (SELECT DISTINCT batch_id, ledger_view, period FROM viewed WHERE late_arrival) t
    JOIN viewed l USING (ledger_view, period)
    WHERE coalesce(l.batch_id, '') <= t.batch_id GROUP BY ALL)
SELECT batch_id, ledger_view, period, losses_before, losses_after, losses_after - losses_before AS losses_delta,
       quotient(losses_before, premium, 4) AS loss_ratio_before, quotient(losses_after, premium, 4) AS loss_ratio_after,
       quotient(losses_before + expenses, premium, 4) AS combined_ratio_before,
       quotient(losses_after + expenses, premium, 4) AS combined_ratio_after,
       (row_number() OVER (PARTITION BY batch_id, ledger_view ORDER BY abs(losses_delta) DESC, period))::INTEGER
           AS delta_rank
FROM figures
