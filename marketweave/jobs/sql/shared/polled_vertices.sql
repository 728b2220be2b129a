-- The entries of every document's vertex list.
SELECT poll_id, board_id, entry_no::INTEGER AS entry_no,
    entry ->> 'id' AS id, entry ->> 'type' AS type, entry ->> 'label' AS label,
    (entry ->> 'in')::BIGINT AS in_degree, (entry ->> 'out')::BIGINT AS out_degree,
    (entry ->> 'degree')::BIGINT AS degree
FROM (
    SELECT poll_id, board_id, unnest(vertices) AS entry, generate_subscripts(vertices, 1) AS entry_no
    FROM polled)
