SELECT hour_start, product_cat, count(*) AS purchases,
    coalesce(sum(price) FILTER (isfinite(price) AND price > 0), 0) AS revenue,
    count(*) FILTER (gained) AS repaired
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start,
        coalesce(h.product_cat, l.product_cat) AS product_cat, coalesce(h.price, l.price) AS price,
        h.product_cat IS NULL AND l.product_cat IS NOT NULL
            OR h.price IS NULL AND l.price IS NOT NULL AS gained
    FROM history h LEFT JOIN listings l USING (product_id)
    WHERE action_type = 'ACHAT' AND event_time IS NOT NULL)
GROUP BY ALL
