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
SELECT line_id, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS review_id, product_id, user_id, profile_name,
       CASE WHEN regexp_full_match(helpfulness_numerator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_numerator AS INTEGER) END AS helpfulness_numerator,
       CASE WHEN regexp_full_match(helpfulness_denominator, '[+-]?[0-9]+') THEN TRY_CAST(helpfulness_denominator AS INTEGER) END AS helpfulness_denominator,
       CASE WHEN regexp_full_match(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS score, time AS review_date, summary, text
FROM f WHERE n_fields = 10
