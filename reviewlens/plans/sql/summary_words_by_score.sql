SELECT word, count(*) AS reviews, avg(score) AS avg_score
FROM (SELECT score, unnest(list_distinct(list_transform(list_filter(regexp_split_to_array(translate(lower(summary), '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]'), lambda x: x <> ''), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')))) AS word
      FROM review_rows WHERE summary IS NOT NULL AND score >= 0)
GROUP BY word
