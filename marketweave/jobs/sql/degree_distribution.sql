SELECT *,
    sum(ids) OVER (PARTITION BY type ORDER BY degree DESC) / sum(ids) OVER (PARTITION BY type)
        AS share_at_least
FROM (
    SELECT type, degree, count(DISTINCT id) AS ids FROM all_vertices
    WHERE id IS NOT NULL GROUP BY ALL)
