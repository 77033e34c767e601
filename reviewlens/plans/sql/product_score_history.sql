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
, s AS (
  SELECT product_id, string_split(regexp_replace(time, '-+$', ''), '-') AS parts,
         CASE WHEN regexp_full_match(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS score
  FROM f WHERE n_fields >= 8
), y AS (
  SELECT product_id, CASE WHEN len(parts) >= 3 THEN CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END END AS year, score FROM s
), m AS (
  SELECT product_id, year, avg(score) AS avg_score FROM y
  WHERE product_id <> '' AND year BETWEEN 2003 AND 2012 AND score >= 0
  GROUP BY ALL
)
SELECT product_id, list({'year': year, 'avg_score': avg_score} ORDER BY year DESC) AS history
FROM m GROUP BY product_id
