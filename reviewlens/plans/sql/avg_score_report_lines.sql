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
  SELECT line_id, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS review_id, product_id, user_id, profile_name,
         CASE WHEN regexp_full_match(helpfulness_numerator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_numerator AS INTEGER) END AS helpfulness_numerator,
         CASE WHEN regexp_full_match(helpfulness_denominator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_denominator AS INTEGER) END AS helpfulness_denominator,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score, CASE WHEN regexp_full_match(time, '[+-]?[0-9]+') THEN TRY_CAST(time AS INTEGER) END AS review_time, summary, text
  FROM f WHERE n_fields = 10
)
, m AS (
  SELECT product_id, CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year, avg(score) AS avg_score
  FROM r
  WHERE product_id IS NOT NULL AND product_id <> '' AND score IS NOT NULL AND score >= 0
    AND review_time IS NOT NULL AND review_time BETWEEN -2147483648 AND 2147483647
    AND CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) BETWEEN 2003 AND 2012
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY product_id, year) AS line_no,
       product_id || chr(9) || CAST(year AS VARCHAR) || ' ' || CAST(avg_score AS VARCHAR) AS line
FROM m
