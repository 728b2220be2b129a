WITH moments AS (
    SELECT *,
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT user_id, event_time FROM history WHERE event_time IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM moments)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS cnt,
    count(DISTINCT product_id) AS products, count(*) FILTER (action_type = 'ACHAT') AS purchases
FROM history JOIN numbered USING (user_id, event_time)
GROUP BY user_id, visit
