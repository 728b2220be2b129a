SELECT row_number() OVER (ORDER BY window_start DESC, action_type NULLS LAST)::INTEGER AS rank, *
FROM (SELECT window_start, window_end, action_type, count(*) AS cnt FROM windowed GROUP BY ALL)
QUALIFY rank <= 5
