SELECT slot_start,
    row_number() OVER (PARTITION BY slot_start ORDER BY users DESC, product_id)::INTEGER AS rank,
    product_id, users
FROM (
    SELECT slot_start, product_id, count(DISTINCT user_id) AS users FROM slotted
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
