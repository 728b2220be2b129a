WITH arcs AS (
    SELECT 'User' AS type, user_id AS id, product_id AS neighbour FROM touches
    UNION ALL SELECT 'Product', product_id, user_id FROM touches),
opposite AS (
    SELECT type, a.id, a.id = b.id AS itself, count(*) AS shared
    FROM arcs a JOIN arcs b USING (type, neighbour) GROUP BY type, a.id, b.id)
SELECT type, id, max(shared) AS links,
    sum(if(itself, 0, shared * (shared - 1) // 2))::BIGINT AS squares
FROM opposite GROUP BY type, id
