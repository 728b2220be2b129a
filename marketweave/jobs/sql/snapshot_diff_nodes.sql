WITH node AS (
    SELECT board_id, poll_id, id, type, label, coalesce(v.degree, 0) AS degree
    FROM polled_vertices v WHERE id IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY poll_id, id)),
succession AS (
    SELECT poll_id,
        lead(poll_id) OVER (PARTITION BY board_id ORDER BY polled_at, poll_id) AS next_poll_id
    FROM polled WHERE usable QUALIFY next_poll_id IS NOT NULL),
earlier AS (
    SELECT node.* REPLACE (next_poll_id AS poll_id) FROM node JOIN succession USING (poll_id))
SELECT board_id, poll_id, id,
    CASE WHEN o.degree IS NULL THEN 'added' WHEN n.degree IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    o.degree AS old_degree, n.degree AS new_degree
FROM node n FULL JOIN earlier o USING (board_id, poll_id, id)
WHERE n.degree IS DISTINCT FROM o.degree
    OR n.type IS DISTINCT FROM o.type OR n.label IS DISTINCT FROM o.label
