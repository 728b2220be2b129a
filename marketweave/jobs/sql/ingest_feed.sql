SELECT event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price,
    event_time::DATE AS event_date
FROM feed_events
