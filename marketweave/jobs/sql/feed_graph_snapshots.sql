WITH active AS (
    SELECT *, max(event_time) OVER (PARTITION BY batch_no) AS snapshot_time FROM feed_events
    QUALIFY event_time >= snapshot_time - INTERVAL 5 MINUTE),
vertex AS (
    SELECT batch_no, snapshot_time, user_id AS id, 'User' AS type,
        'Acheteur (' || user_city || ')' AS label
    FROM active
    UNION SELECT batch_no, snapshot_time, seller_id, 'Seller', 'Vendeur' FROM active
    UNION SELECT batch_no, snapshot_time, product_id, 'Product', product_cat FROM active),
edge AS (
    SELECT batch_no, user_id AS src, product_id AS dst, price FROM active
    UNION ALL SELECT DISTINCT batch_no, seller_id, product_id, price FROM active)
SELECT *, in_degree + out_degree AS degree
FROM (
    SELECT *,
        (SELECT count(*) FROM edge e WHERE e.batch_no = v.batch_no AND e.dst = v.id) AS in_degree,
        (SELECT count(*) FROM edge e WHERE e.batch_no = v.batch_no AND e.src = v.id) AS out_degree
    FROM vertex v)
