WITH r AS (SELECT * FROM review_rows)
, w AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year, unnest(list_transform(list_filter(regexp_split_to_array(translate(lower(summary), '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]'), lambda x: x <> ''), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS word
  FROM r
  WHERE summary IS NOT NULL AND summary <> '' AND review_time IS NOT NULL
    AND review_time BETWEEN -2147483648 AND 2147483647 
), c AS (
  SELECT year, word, count(*) AS word_count FROM w WHERE year >= 1999 GROUP BY year, word
)
SELECT year, word, word_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY word_count DESC, word) AS rank FROM c
) WHERE rank <= 10
