SELECT party_id, legal_name, tax_id, kyc_status, kyc_risk_rating, sanctions_checked, pep_flag, country, region,
       kyc_status = 'REVIEW' OR pep_flag OR NOT sanctions_checked AS kyc_review_required
FROM conform_party
