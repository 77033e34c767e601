WITH raw AS (
  SELECT line_id, file_name, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS p
  FROM review_text_iso
), f AS (
  SELECT line_id, file_name, value, CAST(len(p) AS INTEGER) AS n_fields,
         p[1] AS id, p[2] AS product_id, p[3] AS user_id, p[4] AS profile_name,
         p[5] AS helpfulness_numerator, p[6] AS helpfulness_denominator,
         p[7] AS score, p[8] AS time, p[9] AS summary, p[10] AS text
  FROM raw
)
, r AS (SELECT CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS review_id, user_id, product_id FROM f WHERE n_fields >= 3)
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
, c AS (SELECT product_a, product_b, count(*) AS users FROM fp GROUP BY ALL)
SELECT row_number() OVER (ORDER BY product_a, product_b) AS line_no,
       '(' || product_a || '-' || product_b || ',' || CAST(users AS VARCHAR) || ')' AS line FROM c
