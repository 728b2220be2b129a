WITH quotes AS (
    SELECT product_id, event_time AS valid_from, max(price) AS price FROM history
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
    FROM quotes QUALIFY price IS DISTINCT FROM previous_price)
SELECT product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price, previous_price
FROM changes
