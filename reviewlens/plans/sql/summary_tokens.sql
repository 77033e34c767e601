SELECT review_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT review_id, list_transform(list_filter(regexp_split_to_array(translate(lower(summary), '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]'), lambda x: x <> ''), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS w FROM review_rows WHERE summary IS NOT NULL)
