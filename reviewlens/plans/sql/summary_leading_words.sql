SELECT review_id, regexp_replace(split_part(translate(summary, '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
FROM review_rows WHERE summary IS NOT NULL AND regexp_replace(translate(summary, '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
