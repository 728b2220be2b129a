SELECT poll_id, 'vertices' AS section, * EXCLUDE (poll_id, board_id) FROM polled_vertices
UNION ALL BY NAME
SELECT poll_id, 'edges' AS section, * EXCLUDE (poll_id, board_id) FROM polled_edges
