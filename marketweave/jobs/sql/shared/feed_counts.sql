-- The feed's events per sliding window and action.
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, action_type, count(*) AS cnt
FROM (
    SELECT action_type,
        date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM feed_events WHERE event_time IS NOT NULL)
GROUP BY ALL
