-- For every passing late row and every month that its claim ever had an amount in: what that month must hold now,
-- and what it held after the claim's previous passing row or the base load.
WITH stated AS (
    SELECT *, month_of(origin_date) AS stated_period
    FROM (SELECT *, '5000' AS account_code, loss_date AS origin_date, paid_amount AS amount FROM judged_claim
          UNION ALL SELECT *, '5100', report_date, reserve_amount FROM judged_claim)
    WHERE sound AND batch_id IS NOT NULL),
months AS (
    SELECT claim_id, account_code, stated_period AS origin_period FROM stated
    UNION SELECT source_ref, account_code, origin_period FROM gl_detail WHERE ref_type = 'CLAIM'),
compared AS (
    SELECT *, coalesce(lag(now_required) OVER (PARTITION BY claim_id, account_code, origin_period ORDER BY batch_id),
                       base_amount, 0) AS previously_booked
    FROM (SELECT s.*, m.origin_period, m.origin_period IS NOT DISTINCT FROM stated_period AS is_current,
                 CASE WHEN is_current THEN coalesce(s.amount, 0) ELSE 0 END AS now_required, g.amount AS base_amount,
                 g.line_of_business AS base_line, g.region AS base_region, g.currency AS base_currency
          FROM stated s
          JOIN months m ON m.claim_id = s.claim_id AND m.account_code = s.account_code
          LEFT JOIN gl_detail g ON g.record_id = s.claim_id AND g.account_code = s.account_code
                               AND g.origin_period IS NOT DISTINCT FROM m.origin_period))
SELECT batch_id, claim_id, account_code, origin_period, booking_date, previously_booked, now_required,
       source_system, extract_ts,
       CASE WHEN is_current THEN report_lag_days END AS report_lag_days,
       CASE WHEN is_current THEN origin_date ELSE (origin_period || '-01')::DATE END AS origin_date,
       CASE WHEN is_current THEN line_of_business
            ELSE least(base_line, min(line_of_business) FILTER (is_current) OVER posted) END AS line_of_business,
       CASE WHEN is_current THEN region
            ELSE least(base_region, min(region) FILTER (is_current) OVER posted) END AS region,
       CASE WHEN is_current THEN coalesce(currency, 'USD')
            ELSE least(base_currency, min(coalesce(currency, 'USD')) FILTER (is_current) OVER posted) END AS currency
FROM compared WHERE now_required <> previously_booked
WINDOW posted AS (PARTITION BY claim_id, account_code, origin_period ORDER BY batch_id)
