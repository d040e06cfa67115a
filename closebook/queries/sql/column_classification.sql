SELECT 'dim_party' AS table_name, 'tax_id' AS column_name, 'pii' AS tag, 'LAST_TWO' AS mask_name,
       count(*) AS total_rows, count(tax_id) AS filled_rows
FROM conform_party
UNION ALL SELECT 'dim_party', 'email', 'pii', 'LAST_TWO', count(*), count(email) FROM conform_party
UNION ALL SELECT 'dim_party', 'phone', 'pii', 'LAST_TWO', count(*), count(phone) FROM conform_party
UNION ALL SELECT 'dim_party', 'date_of_birth', 'pii', 'NO_DATE', count(*), count(date_of_birth) FROM conform_party
UNION ALL SELECT 'party_kyc_profile', 'tax_id', 'kyc', 'RESTRICTED', count(*), count(tax_id) FROM conform_party
UNION ALL SELECT 'party_kyc_profile', 'kyc_status', 'kyc', NULL, count(*), count(kyc_status) FROM conform_party
UNION ALL SELECT 'party_kyc_profile', 'kyc_risk_rating', 'kyc', NULL, count(*), count(kyc_risk_rating)
          FROM conform_party
UNION ALL SELECT 'party_kyc_profile', 'pep_flag', 'kyc', NULL, count(*), count(pep_flag) FROM conform_party
