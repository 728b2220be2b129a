WITH moments AS (
    SELECT src, dst, relationship, event_time, count(*) AS n,
        event_time - lag(event_time) OVER (PARTITION BY src, dst, relationship ORDER BY event_time)
            AS pause
    FROM edge_mentions WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
    GROUP BY src, dst, relationship, event_time),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
        OVER (PARTITION BY src, dst, relationship ORDER BY event_time) AS stretch
    FROM moments)
SELECT src, dst, relationship, min(event_time) AS valid_from,
    max(event_time) + INTERVAL 5 MINUTE AS valid_to, sum(n)::BIGINT AS mentions
FROM numbered GROUP BY src, dst, relationship, stretch
