SELECT r.reader, party_id, region, g.legal_name, g.tax_id, g.email, g.phone, g.date_of_birth,
       IF(r.reader = 'screener', p.tax_id, 'RESTRICTED') AS screening_tax_id
FROM conform_party p
JOIN governance_run g USING (party_id)
JOIN (VALUES ('analyst', 'other', ['Europe', 'Asia Pacific']),
             ('officer', 'pii_reader', ['Europe', 'North America']),
             ('screener', 'other', ['Europe', 'Asia Pacific', 'North America']),
             ('auditor', 'other', NULL)) r(reader, reads_as, regions) ON g.reader = reads_as
WHERE regions IS NULL OR list_contains(regions, region)
