-- The entries of every document's edge list.
SELECT poll_id, board_id, entry_no::INTEGER AS entry_no,
    entry ->> 'src' AS src, entry ->> 'dst' AS dst, entry ->> 'relationship' AS relationship,
    (entry ->> 'price')::DOUBLE AS price
FROM (
    SELECT poll_id, board_id, unnest(edges) AS entry, generate_subscripts(edges, 1) AS entry_no
    FROM polled)
