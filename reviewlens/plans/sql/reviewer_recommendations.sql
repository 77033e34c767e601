WITH known AS (SELECT DISTINCT user_id, product_id FROM review_rows WHERE product_id <> '' AND user_id <> '')
, s AS (SELECT user_id, product_id, avg(score) AS score FROM review_rows
        WHERE product_id <> '' AND user_id <> '' AND score BETWEEN 1 AND 5 GROUP BY 1, 2)
, m AS (SELECT avg(score) AS mean FROM s)
, p AS (SELECT product_id, sum(score - mean) / (count(*) + 5) AS better FROM s, m GROUP BY 1)
, u AS (SELECT user_id, sum(score - mean - better) / (count(*) + 5) AS kinder FROM s JOIN p USING (product_id), m GROUP BY 1)
, x AS (SELECT user_id, product_id, score - mean - better - kinder AS surprise
        FROM s JOIN p USING (product_id) JOIN u USING (user_id), m)
, near AS (SELECT a.product_id AS a, b.product_id AS b,
                  round(sum(a.surprise * b.surprise) / (sqrt(sum(a.surprise ** 2) * sum(b.surprise ** 2)) + 1), 6) AS relation
           FROM x a JOIN x b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY a.product_id, relation > 0 ORDER BY abs(relation) DESC, b.product_id) <= 20)
, votes AS (SELECT user_id, b AS product_id, sum(relation * surprise) / (sum(abs(relation)) + 1) AS taste
            FROM x JOIN near ON a = product_id GROUP BY 1, 2)
, reaches AS (SELECT user_id, count(*) + 10 AS reach
              FROM (SELECT user_id FROM known UNION ALL SELECT user_id FROM votes WHERE round(taste, 6) < 0) GROUP BY 1)
, places AS (SELECT product_id, row_number() OVER (ORDER BY round(better, 6) DESC, product_id) AS place FROM p)
, t AS (SELECT user_id, product_id, sum(taste) AS taste
        FROM (SELECT * FROM votes UNION ALL SELECT user_id, product_id, 0 FROM reaches JOIN places ON place <= reach) GROUP BY 1, 2)
, e AS (SELECT user_id, product_id, round(mean + coalesce(better, 0) + coalesce(kinder, 0) + taste, 6) AS expected
        FROM t ANTI JOIN known USING (user_id, product_id) LEFT JOIN p USING (product_id) LEFT JOIN u USING (user_id), m)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY expected DESC, product_id) AS INTEGER) AS rank FROM e)
SELECT user_id, rank, product_id, greatest(1.0, least(5.0, expected)) AS expected_score FROM r WHERE rank <= 10
