SELECT * FROM review_rows WHERE score IS NOT NULL AND score >= 0
