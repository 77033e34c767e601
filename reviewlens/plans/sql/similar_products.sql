WITH e AS (SELECT DISTINCT user_id, product_id FROM review_rows WHERE product_id <> '' AND user_id <> '')
, n AS (SELECT product_id, count(*) AS n FROM e GROUP BY 1)
, c AS (SELECT a.product_id AS product_id, b.product_id AS similar_product_id, count(*) AS common_users
        FROM e a JOIN e b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2)
, s AS (SELECT c.*, common_users / (x.n + y.n - common_users) AS similarity
        FROM c JOIN n x ON c.product_id = x.product_id JOIN n y ON c.similar_product_id = y.product_id)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id
               ORDER BY similarity DESC, common_users DESC, similar_product_id) AS INTEGER) AS rank FROM s)
SELECT product_id, rank, similar_product_id, common_users, similarity FROM r WHERE rank <= 10
