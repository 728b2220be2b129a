WITH ids AS (SELECT DISTINCT poll_id, id FROM polled_vertices),
edge_findings AS (
    SELECT e.poll_id,
        count(*) FILTER (src IS DISTINCT FROM s.id OR dst IS DISTINCT FROM d.id) AS dangling,
        count(*) FILTER (relationship IS DISTINCT FROM 'PROPOSE') AS actions
    FROM polled_edges e
    LEFT JOIN ids s ON s.poll_id = e.poll_id AND s.id = src
    LEFT JOIN ids d ON d.poll_id = e.poll_id AND d.id = dst
    GROUP BY ALL),
recounted AS (
    SELECT *,
        (SELECT count(*) FROM polled_edges e WHERE e.poll_id = v.poll_id AND dst = id) AS ending,
        (SELECT count(*) FROM polled_edges e WHERE e.poll_id = v.poll_id AND src = id) AS leaving
    FROM polled_vertices v),
vertex_findings AS (
    SELECT poll_id,
        count(*) FILTER ((in_degree = ending AND out_degree = leaving
            AND degree = ending + leaving) IS NOT TRUE) AS wrong,
        count(*) FILTER (type = 'User') AS users,
        count(*) FILTER (type = 'Seller') AS sellers,
        count(*) FILTER (type = 'Product') AS products
    FROM recounted GROUP BY ALL)
SELECT poll_id, coalesce(dangling, 0) AS dangling_edges, coalesce(wrong, 0) AS wrong_degrees,
    (total_active_interactions = coalesce(actions, 0) AND active_users_count = coalesce(users, 0)
        AND active_sellers_count = coalesce(sellers, 0)
        AND active_products_count = coalesce(products, 0)) IS TRUE AS stats_agree
FROM polled LEFT JOIN edge_findings USING (poll_id) LEFT JOIN vertex_findings USING (poll_id)
WHERE readable
