WITH chosen AS (
    SELECT type, id FROM vertex_mentions WHERE id IS NOT NULL GROUP BY type, id
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, id) <= 100)
SELECT src, dst, relationship, count(*) AS mentions
FROM (
    SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM interactions
    WHERE user_id IN (SELECT id FROM chosen WHERE type = 'User')
    UNION ALL
    SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IN (SELECT id FROM chosen WHERE type = 'Seller'))
WHERE dst IN (SELECT id FROM chosen WHERE type = 'Product')
GROUP BY ALL
