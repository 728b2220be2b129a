SELECT age_band, product_cat, count(*) AS cnt, count(DISTINCT user_id) AS users,
    count(*) FILTER (action_type = 'ACHAT') AS purchases
FROM interactions
LEFT JOIN (
    SELECT user_id, max(age) // 10 * 10 AS age_band FROM people
    WHERE age BETWEEN 0 AND 120 GROUP BY user_id) USING (user_id)
GROUP BY ALL
