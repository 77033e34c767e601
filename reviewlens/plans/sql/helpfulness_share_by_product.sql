SELECT product_id, CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year, CAST(sum(helpfulness_numerator) AS BIGINT) AS helpful_votes,
       CAST(sum(helpfulness_denominator) AS BIGINT) AS votes,
       sum(helpfulness_numerator) / sum(helpfulness_denominator) AS helpful_share
FROM review_rows
WHERE product_id <> '' AND review_time BETWEEN -2147483648 AND 2147483647 AND helpfulness_denominator > 0
  AND helpfulness_numerator BETWEEN 0 AND helpfulness_denominator
GROUP BY 1, 2
