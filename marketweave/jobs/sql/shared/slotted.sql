-- Each timed event with its five-minute slot.
SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start
FROM history WHERE event_time IS NOT NULL
