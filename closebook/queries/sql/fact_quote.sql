SELECT quote_id, party_id, legal_name AS insured_name, producer_id, line_of_business, q.region, industry_sector,
       sum_insured, requested_limit, deductible, risk_score, tech_price, premium_quoted, quote_status, quote_date,
       underwriter, currency, kyc_risk_rating, quote_status = 'BOUND' AS is_bound,
       quotient(premium_quoted, exact_limit, 6) AS rate_on_line,
       quotient(premium_quoted, exact_price, 4) AS price_adequacy
FROM (SELECT *, billionths(requested_limit) AS exact_limit, billionths(tech_price) AS exact_price FROM conform_quote) q
LEFT JOIN conform_party USING (party_id)
