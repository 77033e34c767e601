WITH w AS (
  SELECT product_id, unnest(list_transform(list_filter(regexp_split_to_array(translate(lower(replace(text, '<br />', ' ')),
    '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]'), lambda x: x <> ''),
    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS word
  FROM review_rows WHERE product_id <> '' AND text IS NOT NULL
), c AS (SELECT product_id, word, count(*) AS a FROM w GROUP BY 1, 2)
, s AS (
  SELECT *, CAST(sum(a) OVER (PARTITION BY product_id) AS DOUBLE) AS n, CAST(sum(a) OVER (PARTITION BY word) AS DOUBLE) - a AS b,
         CAST(sum(a) OVER () AS DOUBLE) AS total FROM c
), q AS (
  SELECT *, total - n AS m, (a + b) / total AS p FROM s WHERE a * (total - n) > b * n
), r AS (SELECT *, 2 * (a * ln(a / (n * p)) + CASE WHEN b > 0 THEN b * ln(b / (m * p)) ELSE 0 END) AS weight FROM q)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY weight DESC, word) AS INTEGER) AS rank, word,
       a AS occurrences, weight
FROM r QUALIFY rank <= 10
