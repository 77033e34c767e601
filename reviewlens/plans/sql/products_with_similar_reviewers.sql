WITH e AS (SELECT DISTINCT user_id, product_id FROM review_rows WHERE product_id <> '' AND user_id <> '')
, n AS (SELECT product_id, count(*) AS n FROM e GROUP BY 1)
, c AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_users
        FROM e a JOIN e b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, common_users, common_users / (x.n + y.n - common_users) AS similarity
FROM c JOIN n x ON product_a = x.product_id JOIN n y ON product_b = y.product_id
WHERE common_users >= 2 AND 10 * common_users >= x.n + y.n - common_users
