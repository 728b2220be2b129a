SELECT * FROM all_degrees
