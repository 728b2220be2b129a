WITH edge AS (
    SELECT window_start, user_id AS src, product_id AS dst, price FROM windowed
    UNION ALL SELECT DISTINCT window_start, seller_id, product_id, price FROM windowed),
counted AS (
    SELECT window_start, id, count(*) AS degree
    FROM (SELECT window_start, unnest([src, dst]) AS id FROM edge)
    WHERE id IS NOT NULL GROUP BY ALL)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY degree DESC, id)::INTEGER AS rank,
    id, degree
FROM counted QUALIFY rank <= 5
