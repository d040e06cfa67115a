-- Each ledger line with its amount in the column of its category, and 0 in the others.
SELECT *,
       CASE WHEN gl_category = 'REVENUE' THEN coalesce(amount, 0) ELSE 0 END AS revenue,
       CASE WHEN gl_category = 'EXPENSE' THEN coalesce(amount, 0) ELSE 0 END AS expense,
       CASE WHEN gl_category = 'LOSS' THEN coalesce(amount, 0) ELSE 0 END AS loss,
       CASE WHEN gl_category = 'RESERVE' THEN coalesce(amount, 0) ELSE 0 END AS reserve
FROM late_ledger_post
