WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, product_id FROM review_rows
  WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
), linked AS (
  SELECT DISTINCT a.product_id AS src, b.product_id AS dst FROM e a JOIN e b USING (user_id)
), reach(src, dst) AS (
  SELECT src, dst FROM linked
  UNION
  SELECT r.src, l.dst FROM reach r JOIN linked l ON r.dst = l.src
)
SELECT src AS product_id, min(dst) AS component FROM reach GROUP BY src
