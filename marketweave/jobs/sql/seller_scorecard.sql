SELECT *, sum(revenue) OVER (PARTITION BY seller_id ORDER BY event_date) AS revenue_to_date
FROM (
    SELECT seller_id, event_time::DATE AS event_date,
        count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users,
        count(*) FILTER (action_type = 'AIME') AS likes,
        count(*) FILTER (action_type = 'VOUT') AS intents,
        count(*) FILTER (action_type = 'ACHAT') AS purchases,
        coalesce(sum(price) FILTER (action_type = 'ACHAT' AND isfinite(price) AND price > 0), 0)
            AS revenue
    FROM history WHERE seller_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
