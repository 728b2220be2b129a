SELECT event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price
FROM history WHERE event_time >= (SELECT max(event_time) FROM history) - INTERVAL 5 MINUTE
