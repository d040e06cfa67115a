SELECT period, b.loss_ratio AS booked_loss_ratio, r.loss_ratio AS restated_loss_ratio,
       unrounded((r.claims_cost - b.claims_cost) * 100, b.premium) AS restatement_pts
FROM monthly_results b JOIN monthly_results r USING (period)
WHERE b.is_booked AND NOT r.is_booked AND b.premium > 0 AND abs(r.claims_cost - b.claims_cost) * 20000 > b.premium
ORDER BY abs(restatement_pts) DESC, period LIMIT 50
