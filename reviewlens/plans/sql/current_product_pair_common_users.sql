WITH r AS (
WITH raw AS (
  SELECT line_id, file_name, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS p
  FROM review_text_epoch
), f AS (
  SELECT line_id, file_name, value, CAST(len(p) AS INTEGER) AS n_fields,
         p[1] AS id, p[2] AS product_id, p[3] AS user_id, p[4] AS profile_name,
         p[5] AS helpfulness_numerator, p[6] AS helpfulness_denominator,
         p[7] AS score, p[8] AS time, p[9] AS summary, p[10] AS text
  FROM raw
)
, r AS (
  SELECT line_id, file_name, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS review_id, product_id, user_id, profile_name,
         CASE WHEN regexp_full_match(helpfulness_numerator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_numerator AS INTEGER) END AS helpfulness_numerator,
         CASE WHEN regexp_full_match(helpfulness_denominator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_denominator AS INTEGER) END AS helpfulness_denominator,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score, CASE WHEN regexp_full_match(time, '[+-]?[0-9]+') THEN TRY_CAST(time AS INTEGER) END AS review_time, summary, text
  FROM f WHERE n_fields = 10
)
SELECT review_id, file_name, line_id, product_id, user_id, profile_name, helpfulness_numerator,
       helpfulness_denominator, score, review_time, summary, text
FROM r WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_name DESC, line_id DESC) = 1
), e AS (SELECT DISTINCT user_id, product_id FROM r WHERE product_id <> '' AND user_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_users
FROM e a JOIN e b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2
