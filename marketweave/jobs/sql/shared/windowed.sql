-- Each timed event once for each of its five sliding windows.
SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM history WHERE event_time IS NOT NULL)
