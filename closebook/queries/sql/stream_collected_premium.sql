SELECT * FROM collected_premium
