SELECT * FROM all_vertices
