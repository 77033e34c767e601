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
, w AS (
  SELECT CAST(year(timezone('Europe/Rome', to_timestamp(review_time))) AS INTEGER) AS year, unnest(list_transform(list_filter(regexp_split_to_array(translate(lower(summary), '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]'), lambda x: x <> ''), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS word
  FROM r
  WHERE summary IS NOT NULL AND summary <> '' AND review_time IS NOT NULL
    AND review_time BETWEEN -2147483648 AND 2147483647 
), c AS (
  SELECT year, word, count(*) AS word_count FROM w WHERE year >= 1999 GROUP BY year, word
)
SELECT year, word, word_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY word_count DESC, word) AS rank FROM c
) WHERE rank <= 10
