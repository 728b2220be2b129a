WITH priced AS (
    SELECT * FROM history WHERE event_time IS NOT NULL AND isfinite(price) AND price > 0),
quotes AS (SELECT product_id, event_time, max(price) AS price FROM priced GROUP BY ALL),
watches AS (
    SELECT user_id, product_id, min(event_time) AS event_time
    FROM priced WHERE user_id IS NOT NULL AND action_type IN ('AIME', 'VOUT') GROUP BY ALL),
alerts AS (
    SELECT user_id, seen.product_id, seen.event_time AS watch_time, seen.price AS watch_price,
        min(later.event_time) AS alert_time, arg_min(later.price, later.event_time) AS alert_price
    FROM watches JOIN quotes seen USING (product_id, event_time)
    JOIN quotes later ON later.product_id = seen.product_id
        AND later.event_time > seen.event_time AND later.price < seen.price
    GROUP BY ALL)
SELECT * FROM alerts
WHERE NOT EXISTS (
    SELECT 1 FROM history bought
    WHERE bought.user_id = alerts.user_id AND bought.product_id = alerts.product_id
        AND action_type = 'ACHAT' AND event_time BETWEEN watch_time AND alert_time)
