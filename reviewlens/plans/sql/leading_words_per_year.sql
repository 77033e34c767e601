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
, k AS (
  SELECT split_part(time, '-', 1) AS year,
         regexp_replace(split_part(translate(summary, '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM f
  WHERE n_fields = 10 AND regexp_replace(time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'Time')
    AND regexp_replace(translate(summary, '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), c AS (SELECT year, word, count(*) AS word_count FROM k GROUP BY ALL)
, l AS (SELECT year, CAST(word_count AS VARCHAR) || '-' || word AS label FROM c)
SELECT year, list(label ORDER BY label DESC) AS entries FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY label DESC) AS rn FROM l
) WHERE rn <= 10 GROUP BY year
