SELECT entity, source_system, count(*) AS row_count, min(extract_ts) AS first_extract, max(extract_ts) AS last_extract
FROM every_raw_row GROUP BY ALL
