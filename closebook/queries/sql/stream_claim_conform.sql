SELECT * FROM conform_claim
