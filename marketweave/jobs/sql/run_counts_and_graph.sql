WITH batches AS (
    SELECT batch_no, count(line) AS events_read, max(event_time) AS snapshot_time
    FROM (SELECT DISTINCT batch_no FROM feed_lines) LEFT JOIN feed_events USING (batch_no)
    GROUP BY batch_no),
counters AS (
    SELECT batch_no, count(*) AS total_active_interactions,
        count(DISTINCT [user_id, user_city]) AS active_users_count,
        count(DISTINCT [seller_id]) AS active_sellers_count,
        count(DISTINCT [product_id, product_cat]) AS active_products_count
    FROM feed_events JOIN batches USING (batch_no)
    WHERE event_time >= snapshot_time - INTERVAL 5 MINUTE GROUP BY batch_no)
SELECT *,
    (SELECT sum(cnt)::BIGINT FROM feed_counts
        WHERE window_start = date_trunc('minute', snapshot_time)) AS window_cnt
FROM batches LEFT JOIN counters USING (batch_no)
