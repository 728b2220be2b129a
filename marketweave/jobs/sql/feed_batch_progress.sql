WITH batches AS (
    SELECT batch_no, count(line) AS events, max(event_time) AS newest
    FROM (SELECT DISTINCT batch_no FROM feed_lines) LEFT JOIN feed_events USING (batch_no)
    GROUP BY batch_no),
saved AS (
    SELECT batch_no, count(*) AS active,
        count(DISTINCT [user_id, user_city]) + count(DISTINCT [seller_id])
            + count(DISTINCT [product_id, product_cat]) AS vertices,
        count(DISTINCT (seller_id, product_id, price)) AS offers
    FROM feed_events JOIN batches USING (batch_no)
    WHERE event_time >= newest - INTERVAL 5 MINUTE GROUP BY batch_no)
SELECT batch_no,
    CASE WHEN events = 0 THEN 'empty' WHEN newest IS NULL THEN 'timeless' ELSE 'saved' END AS status,
    coalesce(active, 0) AS active_events, coalesce(vertices, 0) AS vertices_saved,
    coalesce(active + offers, 0) AS edges_saved
FROM batches LEFT JOIN saved USING (batch_no)
