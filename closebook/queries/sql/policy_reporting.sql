SELECT * EXCLUDE (collected_premium), quotient(net_premium, gwp, 4) AS retention_ratio FROM policy_book_run
