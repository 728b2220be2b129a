SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY common_users DESC, related_id)::INTEGER
        AS rank,
    related_id, common_users
FROM (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS common_users
    FROM touches a JOIN touches b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2)
QUALIFY rank <= 5
