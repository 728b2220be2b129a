SELECT window_start, window_end, action_type, count(*) AS cnt
FROM windowed JOIN marks USING (batch_no)
WHERE (mark IS NULL OR window_end > mark)
    AND window_end <= (SELECT max(event_time) FROM history) - INTERVAL 10 MINUTE
GROUP BY ALL
