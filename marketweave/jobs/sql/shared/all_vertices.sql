-- The distinct vertices, each with the degrees of its id.
SELECT id, type, label, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
    coalesce(degree, 0) AS degree
FROM (SELECT DISTINCT id, type, label FROM vertex_mentions) LEFT JOIN all_degrees USING (id)
