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
SELECT line_id, file_name, value FROM f
WHERE n_fields >= 8 AND regexp_replace(time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'Time')
