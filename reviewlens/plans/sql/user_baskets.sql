SELECT user_id, list(product_id ORDER BY review_id, product_id) AS products FROM review_rows
WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id
