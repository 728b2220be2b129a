SELECT file_name, line_no,
    CASE WHEN broken THEN 'broken'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN (starts_with(user_id, 'usr_') AND starts_with(product_id, 'prod_')
            AND starts_with(seller_id, 'sel_')) IS NOT TRUE THEN 'bad_id'
        WHEN (action_type IN ('AIME', 'VOUT', 'ACHAT')) IS NOT TRUE THEN 'bad_action'
        WHEN (price > 0) IS NOT TRUE THEN 'bad_price'
    END AS reason,
    line
FROM feed_events WHERE reason IS NOT NULL
