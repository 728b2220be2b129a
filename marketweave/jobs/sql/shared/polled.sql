-- Each poll with the sections of its document, if that is one JSON object.
SELECT poll_id, board_id, polled_at, body, doc IS NOT NULL AS readable,
    doc ->> '$.stats.timestamp' AS stats_time,
    (doc ->> '$.stats.total_active_interactions')::BIGINT AS total_active_interactions,
    (doc ->> '$.stats.active_users_count')::BIGINT AS active_users_count,
    (doc ->> '$.stats.active_sellers_count')::BIGINT AS active_sellers_count,
    (doc ->> '$.stats.active_products_count')::BIGINT AS active_products_count,
    json_extract(doc, '$.vertices[*]') AS vertices,
    json_extract(doc, '$.edges[*]') AS edges,
    coalesce(len(json_extract(doc, '$.vertices[*]')) > 0, false) AS usable
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM state_polls)
