WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS n
    FROM (SELECT DISTINCT seller_id, user_id FROM interactions WHERE user_id IS NOT NULL))
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS common_users,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.n, b.n
HAVING count(*) >= 2 AND 10 * count(*) >= a.n + b.n - count(*)
