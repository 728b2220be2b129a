SELECT max(event_time) AS snapshot_time, count(*) AS total_active_interactions,
    count(DISTINCT [user_id, user_city]) AS active_users_count,
    count(DISTINCT [seller_id]) AS active_sellers_count,
    count(DISTINCT [product_id, product_cat]) AS active_products_count,
    count(DISTINCT user_id) AS distinct_user_ids
FROM history WHERE event_time >= (SELECT max(event_time) FROM history) - INTERVAL 5 MINUTE
