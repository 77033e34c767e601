WITH raw AS (
  SELECT 'epoch' AS feed, line_id, file_name, value, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM review_text_epoch
  UNION ALL
  SELECT 'iso', line_id, file_name, value, string_split(regexp_replace(value, ',+$', ''), ',') FROM review_text_iso
), f AS (SELECT *, p[8] AS time, string_split(regexp_replace(p[8], '-+$', ''), '-') AS d FROM raw WHERE len(p) = 10)
, e AS (SELECT *, DATE '1970-01-01' + CAST(floor(TRY_CAST(time AS INTEGER) / 86400) AS INTEGER) AS day
        FROM f WHERE feed = 'epoch' AND regexp_full_match(time, '[+-]?[0-9]+'))
, m AS (
  SELECT feed, line_id, file_name, value, year(day) * 12 + month(day) AS reviewed FROM e
  UNION ALL
  SELECT feed, line_id, file_name, value, TRY_CAST(d[1] AS INTEGER) * 12 + TRY_CAST(d[2] AS INTEGER)
  FROM f WHERE feed = 'iso' AND len(d) >= 3 AND regexp_full_match(d[1], '[+-]?[0-9]+')
    AND regexp_full_match(d[2], '[0-9]+') AND TRY_CAST(d[2] AS INTEGER) BETWEEN 1 AND 12
)
SELECT * FROM (
  SELECT feed, line_id, file_name, value,
         CAST(TRY_CAST(regexp_extract(file_name, '^incoming/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) * 12
              + TRY_CAST(regexp_extract(file_name, '^incoming/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) - reviewed AS INTEGER) AS delay_months
  FROM m) WHERE delay_months > 12
