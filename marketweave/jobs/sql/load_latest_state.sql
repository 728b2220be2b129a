SELECT board_id, poll_id,
    CASE WHEN body IS NULL THEN 'absent' WHEN readable THEN 'ok' ELSE 'error' END AS status,
    stats_time,
    if(body IS NULL, 0, total_active_interactions) AS total_active_interactions,
    if(body IS NULL, 0, active_users_count) AS active_users_count,
    if(body IS NULL, 0, active_sellers_count) AS active_sellers_count,
    if(body IS NULL, 0, active_products_count) AS active_products_count,
    if(body IS NULL, 0, len(vertices)) AS vertex_count,
    if(body IS NULL, 0, len(edges)) AS edge_count
FROM polled
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY polled_at DESC, poll_id DESC) = 1
