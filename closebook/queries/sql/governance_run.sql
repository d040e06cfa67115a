SELECT party_id, 'pii_reader' AS reader, legal_name, tax_id, email, phone, date_of_birth FROM conform_party
UNION ALL
SELECT party_id, 'other', legal_name, concat('****', right(tax_id, 2)), concat('****', right(email, 2)),
       concat('****', right(phone, 2)), NULL
FROM conform_party
