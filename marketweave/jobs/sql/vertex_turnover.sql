WITH timed AS (
    SELECT *, event_time > (SELECT max(event_time) FROM history) - INTERVAL 24 HOUR AS recent
    FROM history WHERE event_time > (SELECT max(event_time) FROM history) - INTERVAL 48 HOUR),
edge AS (
    SELECT recent, user_id AS src, product_id AS dst, price FROM timed
    UNION ALL SELECT DISTINCT recent, seller_id, product_id, price FROM timed),
counted AS (
    SELECT id, nullif(count(*) FILTER (NOT recent), 0) AS old_degree,
        nullif(count(*) FILTER (recent), 0) AS new_degree
    FROM (SELECT recent, unnest([src, dst]) AS id FROM edge)
    WHERE id IS NOT NULL GROUP BY id)
SELECT id,
    CASE WHEN old_degree IS NULL THEN 'added' WHEN new_degree IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    old_degree, new_degree
FROM counted WHERE old_degree IS DISTINCT FROM new_degree
