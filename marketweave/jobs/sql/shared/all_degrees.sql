-- The degrees of every id.
SELECT id, sum(ending)::BIGINT AS in_degree, sum(1 - ending)::BIGINT AS out_degree, count(*) AS degree
FROM (SELECT dst AS id, 1 AS ending FROM all_edges UNION ALL SELECT src, 0 FROM all_edges)
WHERE id IS NOT NULL GROUP BY id
