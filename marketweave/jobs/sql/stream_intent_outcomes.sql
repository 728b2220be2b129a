SELECT *,
    CASE WHEN purchase_time IS NOT NULL THEN 'bought'
        WHEN (SELECT max(event_time) FROM history) > intent_time + INTERVAL 60 MINUTE
            THEN 'abandoned'
        ELSE 'open'
    END AS outcome
FROM (
    SELECT i.user_id, i.product_id, i.event_time AS intent_time, min(p.event_time) AS purchase_time
    FROM history i
    LEFT JOIN (SELECT * FROM history WHERE action_type = 'ACHAT') p
        ON p.user_id = i.user_id AND p.product_id = i.product_id
        AND p.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 60 MINUTE
    WHERE i.action_type = 'VOUT'
        AND i.user_id IS NOT NULL AND i.product_id IS NOT NULL AND i.event_time IS NOT NULL
    GROUP BY ALL)
