SELECT source_system, left(extract_ts, 10) AS extract_day, count(*) AS row_count,
       sum(millionths(amount)) AS control_total
FROM raw_billing_transaction GROUP BY ALL
