-- An edge per event, and one per distinct offer.
SELECT user_id AS src, product_id AS dst, action_type AS relationship, price FROM interactions
UNION ALL
SELECT DISTINCT seller_id, product_id, 'PROPOSE', price FROM interactions
