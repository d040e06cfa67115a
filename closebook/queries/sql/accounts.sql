SELECT * FROM (VALUES
    ('4000', 'Gross Written Premium', 'REVENUE'),
    ('5000', 'Losses Paid', 'LOSS'),
    ('5100', 'Loss Reserves', 'RESERVE'),
    ('6100', 'Broker Commission', 'EXPENSE'),
    ('6200', 'Taxes & Fees', 'EXPENSE')
) chart(account_code, account_name, gl_category)
