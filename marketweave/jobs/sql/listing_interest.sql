SELECT l.product_id, l.seller_id,
    count(*) FILTER (action_type = 'AIME') AS likes,
    count(*) FILTER (action_type = 'VOUT') AS intents,
    count(*) FILTER (action_type = 'ACHAT') AS purchases,
    count(batch_no) FILTER ((action_type IN ('AIME', 'VOUT', 'ACHAT')) IS NOT TRUE) AS other_actions,
    count(DISTINCT user_id) AS users, max(event_time) AS last_seen
FROM listings l LEFT JOIN history USING (product_id)
GROUP BY ALL
