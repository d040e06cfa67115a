SELECT party_id, party_type, party_kind, legal_name, tax_id, email, phone, date_of_birth, address_line, city, country,
       postal_code, region, kyc_status, kyc_risk_rating, source_system AS mastered_from,
       kyc_risk_rating = 'HIGH' AS is_high_risk
FROM conform_party
