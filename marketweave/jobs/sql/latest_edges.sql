SELECT src, dst, relationship, price, event_time AS last_seen,
    count(*) OVER (PARTITION BY src, dst, relationship) AS mentions
FROM edge_mentions
QUALIFY row_number() OVER (PARTITION BY src, dst, relationship
    ORDER BY event_time DESC NULLS LAST, price DESC NULLS LAST) = 1
