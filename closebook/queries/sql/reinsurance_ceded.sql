SELECT line_of_business, treaty_type, count(*) AS treaties, sum(ceded_premium) AS ceded_premium,
       quotient(sum(exact_share), count(*), 3) AS avg_ceded_share
FROM (SELECT *, billionths(ceded_share) AS exact_share FROM conform_treaty) GROUP BY line_of_business, treaty_type
