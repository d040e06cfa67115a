SELECT line_of_business, region, policy_year, count(*) AS policies, count(*) FILTER (is_inforce) AS inforce_policies,
       sum(gross_written_premium) AS gwp, sum(net_premium) AS net_premium, sum(c.collected_premium) AS collected_premium
FROM fact_policy LEFT JOIN collected_premium c USING (policy_id) GROUP BY ALL
