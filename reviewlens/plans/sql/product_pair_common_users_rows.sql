WITH r AS (SELECT * FROM review_rows)
, e AS (SELECT DISTINCT user_id, product_id FROM r
        WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_users
FROM e a JOIN e b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY ALL
