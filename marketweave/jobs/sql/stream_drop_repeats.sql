SELECT event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price,
    min(batch_no) AS first_batch_no
FROM history JOIN marks USING (batch_no)
WHERE event_time >= coalesce(mark, event_time)
GROUP BY ALL
