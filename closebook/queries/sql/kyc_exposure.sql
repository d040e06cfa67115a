SELECT party_id, kyc_risk_rating, kyc_review_required,
       (SELECT count(*) FROM fact_policy p WHERE p.party_id = k.party_id AND is_inforce) AS inforce_policies,
       (SELECT coalesce(sum(gross_written_premium), 0) FROM fact_policy p WHERE p.party_id = k.party_id AND is_inforce)
           AS inforce_premium,
       (SELECT count(*) FROM fact_claim c WHERE c.party_id = k.party_id AND is_open) AS open_claims,
       (SELECT coalesce(sum(reserve_amount), 0) FROM fact_claim c WHERE c.party_id = k.party_id AND is_open)
           AS open_reserves,
       (SELECT count(*) FROM fact_claim c JOIN claims_book_run USING (claim_id) WHERE c.party_id = k.party_id)
           AS triaged_claims
FROM party_kyc_profile k WHERE kyc_review_required OR kyc_risk_rating = 'HIGH'
