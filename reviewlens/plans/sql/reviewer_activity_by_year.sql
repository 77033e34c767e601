SELECT user_id, CAST(year(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS INTEGER) AS year, count(DISTINCT review_id) AS reviews, count(DISTINCT nullif(product_id, '')) AS products
FROM review_rows WHERE user_id <> '' AND review_time BETWEEN -2147483648 AND 2147483647
GROUP BY 1, 2
