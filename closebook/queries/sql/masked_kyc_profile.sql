SELECT party_id, 'kyc_reader' AS reader, * EXCLUDE (party_id) FROM party_kyc_profile
UNION ALL
SELECT party_id, 'other', * EXCLUDE (party_id) REPLACE ('RESTRICTED' AS tax_id) FROM party_kyc_profile
