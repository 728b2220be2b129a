SELECT offers.seller_id, product_id,
    count(*) FILTER (user_id = offers.seller_id) AS own_actions,
    count(*) FILTER (user_id = offers.seller_id AND action_type = 'ACHAT') AS own_purchases,
    count(*) FILTER (user_id = offers.seller_id) / count(*) AS own_share
FROM interactions
JOIN (SELECT DISTINCT seller_id, product_id FROM interactions) offers USING (product_id)
GROUP BY offers.seller_id, product_id HAVING own_actions > 0
