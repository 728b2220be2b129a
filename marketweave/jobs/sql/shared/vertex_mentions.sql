-- The three vertices that each event names.
SELECT event_time, user_id AS id, 'User' AS type, 'Acheteur (' || user_city || ')' AS label
FROM history
UNION ALL SELECT event_time, seller_id, 'Seller', 'Vendeur' FROM history
UNION ALL SELECT event_time, product_id, 'Product', product_cat FROM history
