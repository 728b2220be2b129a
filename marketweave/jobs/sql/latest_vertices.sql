SELECT id, type, label, event_time AS last_seen, variants
FROM vertex_mentions
JOIN (SELECT id, count(DISTINCT [type, label]) AS variants FROM vertex_mentions GROUP BY id)
    USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY event_time DESC NULLS LAST, type DESC, label DESC NULLS LAST) = 1
