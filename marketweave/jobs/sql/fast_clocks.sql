SELECT user_id, count(*) AS cnt, count(*) FILTER (event_time > arrived_at) AS ahead,
    max(epoch_us(event_time) - epoch_us(arrived_at)) AS max_lead_us
FROM history WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id HAVING ahead > 0
