SELECT product_id, CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year FROM review_rows
WHERE product_id IS NOT NULL AND product_id <> '' AND review_time IS NOT NULL
GROUP BY ALL HAVING bool_or(coalesce(score >= 0, false))
