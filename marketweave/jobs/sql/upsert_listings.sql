WITH seen AS (
    SELECT product_id, max(event_time) AS last_seen,
        last(product_cat ORDER BY event_time, product_cat)
            FILTER (product_cat IS NOT NULL) AS product_cat,
        last(seller_id ORDER BY event_time, seller_id)
            FILTER (seller_id IS NOT NULL) AS seller_id,
        last(price ORDER BY event_time, price)
            FILTER (price IS NOT NULL) AS price
    FROM history WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY product_id)
SELECT product_id, coalesce(s.product_cat, l.product_cat) AS product_cat,
    coalesce(s.seller_id, l.seller_id) AS seller_id, coalesce(s.price, l.price) AS price, last_seen,
    CASE WHEN l.product_id IS NULL THEN 'inserted'
        WHEN coalesce(s.product_cat, l.product_cat) IS DISTINCT FROM l.product_cat
            OR coalesce(s.seller_id, l.seller_id) IS DISTINCT FROM l.seller_id
            OR coalesce(s.price, l.price) IS DISTINCT FROM l.price THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM listings l FULL JOIN seen s USING (product_id)
