SELECT * EXCLUDE (source_system, extract_ts) FROM conform_producer
