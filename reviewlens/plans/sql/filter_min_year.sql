SELECT * FROM review_rows WHERE review_time IS NOT NULL AND review_time >= 915148800
