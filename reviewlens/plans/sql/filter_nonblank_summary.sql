SELECT * FROM review_rows WHERE summary IS NOT NULL AND regexp_replace(translate(summary, '_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
