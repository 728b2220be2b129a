SELECT event_time, user_id, product_id, action_type, count(*) AS sendings,
    count(DISTINCT (user_city, product_cat, seller_id, price)) AS versions,
    concat_ws(',',
        if(count(DISTINCT [user_city]) > 1, 'user_city', NULL),
        if(count(DISTINCT [product_cat]) > 1, 'product_cat', NULL),
        if(count(DISTINCT [seller_id]) > 1, 'seller_id', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL)) AS fields
FROM history
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND action_type IS NOT NULL
GROUP BY event_time, user_id, product_id, action_type HAVING versions > 1
