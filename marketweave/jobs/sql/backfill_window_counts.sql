SELECT window_start, window_end, action_type, old_cnt, cnt,
    CASE WHEN old_cnt IS NULL THEN 'inserted' WHEN cnt > old_cnt THEN 'updated' ELSE 'unchanged'
    END AS change
FROM (
    SELECT window_start, window_end, action_type,
        sum(earlier)::BIGINT AS old_cnt, sum(n)::BIGINT AS cnt
    FROM (
        SELECT window_start, window_end, action_type, 1 AS earlier, 1 AS n FROM windowed
        UNION ALL SELECT window_start, window_end, action_type, NULL, cnt FROM feed_counts)
    GROUP BY ALL)
