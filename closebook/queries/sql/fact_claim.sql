SELECT * EXCLUDE (late_arrival, booking_date) FROM claim_fact_versions WHERE NOT late_arrival
