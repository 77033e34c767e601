WITH r AS (SELECT * FROM review_rows)
, m AS (
  SELECT product_id, CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year, avg(score) AS avg_score
  FROM r
  WHERE product_id IS NOT NULL AND product_id <> '' AND score IS NOT NULL AND score >= 0
    AND review_time IS NOT NULL AND review_time BETWEEN -2147483648 AND 2147483647
    AND CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) BETWEEN 2003 AND 2012
  GROUP BY ALL
)
SELECT product_id, list({'year': year, 'avg_score': avg_score} ORDER BY year DESC) AS history
FROM m GROUP BY product_id
