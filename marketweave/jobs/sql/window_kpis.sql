SELECT window_start, window_end, count(*) AS total_active_interactions,
    count(DISTINCT [user_id, user_city]) AS active_users_count,
    count(DISTINCT [seller_id]) AS active_sellers_count,
    count(DISTINCT [product_id, product_cat]) AS active_products_count,
    count(DISTINCT user_id) AS distinct_user_ids
FROM windowed GROUP BY ALL
