SELECT hour_start,
    if(hour_start + INTERVAL 1 HOUR > (SELECT max(event_time) FROM history) - INTERVAL 15 MINUTE,
        'live', 'archive') AS store,
    cnt, oldest, newest
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS cnt,
        min(event_time) AS oldest, max(event_time) AS newest
    FROM history GROUP BY ALL)
