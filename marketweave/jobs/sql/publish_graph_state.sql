WITH active AS (
    SELECT * FROM history
    WHERE batch_no = (SELECT max(batch_no) FROM history WHERE event_time IS NOT NULL)
    QUALIFY event_time >= max(event_time) OVER () - INTERVAL 5 MINUTE),
edge AS (
    SELECT user_id AS src, product_id AS dst, action_type AS relationship, price FROM active
    UNION ALL SELECT DISTINCT seller_id, product_id, 'PROPOSE', price FROM active),
vertex AS (
    SELECT *,
        (SELECT count(*) FROM edge WHERE dst = id) AS in_degree,
        (SELECT count(*) FROM edge WHERE src = id) AS out_degree
    FROM (
        SELECT user_id AS id, 'User' AS type, 'Acheteur (' || user_city || ')' AS label FROM active
        UNION SELECT seller_id, 'Seller', 'Vendeur' FROM active
        UNION SELECT product_id, 'Product', product_cat FROM active))
SELECT 'vertices' AS section, *, in_degree + out_degree AS degree FROM vertex
UNION ALL BY NAME SELECT 'edges' AS section, * FROM edge
UNION ALL BY NAME
SELECT 'stats' AS section, 'active_' || lower(type) || 's_count' AS id, count(*) AS cnt
FROM vertex GROUP BY type
UNION ALL BY NAME
SELECT 'stats' AS section, 'total_active_interactions' AS id, count(*) AS cnt
FROM active HAVING count(*) > 0
