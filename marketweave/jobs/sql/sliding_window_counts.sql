SELECT window_start, window_end, action_type, count(*) AS cnt FROM windowed GROUP BY ALL
