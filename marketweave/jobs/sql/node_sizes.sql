SELECT id, type, label AS title, degree,
    CASE WHEN type <> 'Product' THEN 12 + least(2 * degree, 20) END AS size
FROM vertex_mentions JOIN all_degrees USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY event_time DESC NULLS LAST, type DESC, label DESC NULLS LAST) = 1
