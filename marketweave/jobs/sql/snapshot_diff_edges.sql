WITH edge AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, src, dst, relationship, price
    FROM edge_mentions WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot, src, dst, relationship
        ORDER BY event_time DESC, price DESC NULLS LAST) = 1),
succession AS (
    SELECT slot, lead(slot) OVER (ORDER BY slot) AS next_slot FROM (SELECT DISTINCT slot FROM edge)
    QUALIFY next_slot IS NOT NULL),
earlier AS (SELECT edge.* REPLACE (next_slot AS slot) FROM edge JOIN succession USING (slot))
SELECT coalesce(n.slot, o.slot) AS slot_start, coalesce(n.src, o.src) AS src,
    coalesce(n.dst, o.dst) AS dst, coalesce(n.relationship, o.relationship) AS relationship,
    CASE WHEN o.slot IS NULL THEN 'added' WHEN n.slot IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    o.price AS old_price, n.price AS new_price
FROM edge n FULL JOIN earlier o
    ON n.slot = o.slot AND n.src IS NOT DISTINCT FROM o.src AND n.dst IS NOT DISTINCT FROM o.dst
    AND n.relationship IS NOT DISTINCT FROM o.relationship
WHERE n.slot IS NULL OR o.slot IS NULL OR n.price IS DISTINCT FROM o.price
