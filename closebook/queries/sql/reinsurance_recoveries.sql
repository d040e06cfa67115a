SELECT treaty_id, treaty_type, line_of_business, ceded_premium, count(claim_id) AS covered_claims,
       count(*) FILTER (loss > 0) AS claims_in_layer, sum(loss)::DECIMAL(28,2) AS layer_losses,
       round(sum(loss)::DECIMAL(27,2) * share::DECIMAL(10,9), 2) AS recoverable
FROM (SELECT t.*, claim_id, billionths(ceded_share) AS share,
             least(greatest(incurred_amount - greatest(cents(attachment_point), 0), 0),
                   IF(cents(treaty_limit) >= 0, cents(treaty_limit), NULL)) AS loss
      FROM conform_treaty t LEFT JOIN late_claim_upsert c
        ON c.line_of_business = t.line_of_business AND loss_date >= inception_date AND loss_date <= inception_date + 364)
GROUP BY treaty_id, treaty_type, line_of_business, ceded_premium, share
