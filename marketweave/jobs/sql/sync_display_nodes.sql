SELECT board_id, id, type, label AS title, coalesce(v.degree, 0) AS degree,
    CASE WHEN type IS DISTINCT FROM 'Product' THEN 12 + least(2 * coalesce(v.degree, 0), 20)
    END AS size
FROM polled_vertices v JOIN last_usable USING (poll_id)
WHERE id IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY board_id, id)
