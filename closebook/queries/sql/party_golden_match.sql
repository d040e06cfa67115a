WITH RECURSIVE held AS (
    SELECT party_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS match_key
    FROM conform_party WHERE regexp_matches(tax_id, '[1-9]')
    UNION ALL
    SELECT party_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM conform_party WHERE regexp_full_match(trim(email, ' '), '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+')),
reached(party_id, other) AS (
    SELECT party_id, party_id FROM conform_party
    UNION
    SELECT r.party_id, b.party_id FROM reached r JOIN held a ON a.party_id = r.other JOIN held b USING (match_key))
SELECT party_id, min(other) AS golden_party_id, count(*) AS group_size FROM reached GROUP BY party_id
