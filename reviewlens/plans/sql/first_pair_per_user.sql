WITH r AS (SELECT review_id, user_id, product_id FROM review_rows WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
, d AS (
  SELECT user_id, product_id, min(review_id IS NULL) AS nl, min(review_id) FILTER (WHERE review_id IS NOT NULL) AS o
  FROM r GROUP BY user_id, product_id
), d2 AS (SELECT user_id, product_id, nl, CASE WHEN nl THEN NULL ELSE o END AS o FROM d),
mx AS (SELECT user_id, max(product_id) AS mx FROM d2 GROUP BY user_id),
a AS (
  SELECT d2.user_id, arg_min(d2.product_id, (d2.nl, d2.o, d2.product_id)) AS product_a
  FROM d2 JOIN mx USING (user_id) WHERE d2.product_id < mx.mx GROUP BY d2.user_id
),
fp AS (
  SELECT a.user_id, a.product_a, arg_min(d2.product_id, (d2.nl, d2.o, d2.product_id)) AS product_b
  FROM a JOIN d2 ON a.user_id = d2.user_id AND d2.product_id > a.product_a
  GROUP BY a.user_id, a.product_a
)
SELECT user_id, product_a, product_b FROM fp
