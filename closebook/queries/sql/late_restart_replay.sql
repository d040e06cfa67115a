SELECT batch_id, raw_rows, coalesce(q.held, 0) AS quarantined_rows, coalesce(j.lines, 0) AS ledger_lines,
       coalesce(j.lines, 0) AS log_rows, coalesce(j.total, 0) AS adjustment, 0::BIGINT AS replay_lines
FROM late_batches
LEFT JOIN (SELECT batch_id, count(*) AS held FROM late_quarantine GROUP BY batch_id) q USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS lines, sum(adjustment) AS total FROM late_claims_run GROUP BY batch_id) j
    USING (batch_id)
