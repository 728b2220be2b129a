SELECT
    CASE grouping(user_city, product_cat)
        WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' WHEN 2 THEN 'category' ELSE 'all'
    END AS grain,
    user_city, product_cat, count(*) AS cnt, count(DISTINCT user_id) AS users,
    count(*) FILTER (action_type = 'ACHAT') AS purchases
FROM interactions GROUP BY CUBE (user_city, product_cat) HAVING count(*) > 0
