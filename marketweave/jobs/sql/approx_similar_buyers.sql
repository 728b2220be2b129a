-- All qualifying pairs. The job may miss a few that share only popular products.
WITH basket AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM touches)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_products,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM basket a JOIN basket b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING count(*) >= 3 AND 5 * count(*) >= 2 * (a.n + b.n - count(*))
