WITH alive AS (
    SELECT DISTINCT moment, src, dst, relationship
    FROM (
        SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS moment
        FROM edge_mentions)
    WHERE moment >= event_time AND src IS NOT NULL AND dst IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 MINUTE)) AS moment FROM alive)
SELECT moment, count(src) AS edges, count(*) FILTER (relationship = 'PROPOSE') AS offers
FROM calendar LEFT JOIN alive USING (moment) GROUP BY moment
