-- The two edges that each event names.
SELECT event_time, price, user_id AS src, product_id AS dst, action_type AS relationship FROM history
UNION ALL SELECT event_time, price, seller_id, product_id, 'PROPOSE' FROM history
