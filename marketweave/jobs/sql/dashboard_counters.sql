SELECT p.poll_id, p.board_id, shown_poll_id,
    coalesce(total_active_interactions, 0) AS total_active_interactions,
    coalesce(active_users_count, 0) AS active_users_count,
    coalesce(active_sellers_count, 0) AS active_sellers_count,
    coalesce(active_products_count, 0) AS active_products_count
FROM (
    SELECT poll_id, board_id, last_value(if(usable, poll_id, NULL) IGNORE NULLS)
        OVER (PARTITION BY board_id ORDER BY polled_at, poll_id) AS shown_poll_id
    FROM polled) p
LEFT JOIN polled shown ON shown.poll_id = shown_poll_id
