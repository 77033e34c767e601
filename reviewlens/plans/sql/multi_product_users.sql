WITH r AS (SELECT review_id, user_id, product_id FROM review_rows WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id FROM r GROUP BY user_id HAVING min(product_id) < max(product_id)
