SELECT product_id, avg(score) AS avg_score FROM review_rows
WHERE product_id IS NOT NULL AND product_id <> '' AND score IS NOT NULL AND score >= 0 GROUP BY product_id
