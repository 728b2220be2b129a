SELECT *
FROM (
    SELECT *,
        (SELECT count(*) FROM history h
            WHERE h.action_type IS NOT DISTINCT FROM w.action_type
                AND event_time >= window_start - INTERVAL 60 MINUTE AND event_time < window_start
        ) AS prior_cnt
    FROM (SELECT window_start, action_type, count(*) AS cnt FROM windowed GROUP BY ALL) w
    WHERE cnt >= 10 AND window_start >= (SELECT min(event_time) FROM history) + INTERVAL 60 MINUTE)
WHERE 4 * cnt >= prior_cnt
