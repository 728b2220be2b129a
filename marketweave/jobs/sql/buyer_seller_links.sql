SELECT user_id, offers.seller_id, count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (action_type = 'ACHAT') AS products_bought
FROM interactions
JOIN (SELECT DISTINCT seller_id, product_id FROM interactions) offers USING (product_id)
WHERE user_id IS NOT NULL AND offers.seller_id IS NOT NULL
GROUP BY ALL
