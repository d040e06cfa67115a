SELECT count(DISTINCT batch_id) AS late_batches, count(DISTINCT claim_id) AS late_claims,
       coalesce(sum(adjustment) FILTER (entry_type = 'PRIOR_PERIOD_ADJ'), 0) AS prior_period_adj,
       coalesce(sum(adjustment) FILTER (entry_type = 'LATE_ADJ'), 0) AS open_period_adj,
       (SELECT count(closed_on) FROM period_close) AS closed_periods,
       (SELECT max(posting_period) FROM period_close WHERE status = 'CLOSED') AS closed_through
FROM late_claims_run
