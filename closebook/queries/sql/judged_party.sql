SELECT *, kyc_status <> 'REVIEW' AS dq_kyc_ok,
       party_id IS NOT NULL AND tax_id IS NOT NULL AS sound,
       concat_ws(',',
           CASE WHEN party_id IS NULL THEN 'NN_party_id' END,
           CASE WHEN tax_id IS NULL THEN 'CR002' END,
           CASE WHEN (kyc_status IN ('CLEARED', 'PENDING', 'REVIEW')) IS NOT TRUE THEN 'DQ_party_kyc_status' END,
           CASE WHEN regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+') IS NOT TRUE
                THEN 'CR004' END) AS failed_rules
FROM (SELECT * REPLACE (trim(legal_name, ' ') AS legal_name, iso_day(date_of_birth) AS date_of_birth,
                        trim(capitals(kyc_status), ' ') AS kyc_status,
                        trim(capitals(kyc_risk_rating), ' ') AS kyc_risk_rating)
      FROM raw_party
      QUALIFY party_id IS NULL OR row_number() OVER (PARTITION BY party_id ORDER BY extract_ts DESC) = 1)
