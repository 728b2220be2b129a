WITH batches AS (
    SELECT batch_no, count(*) AS cnt, count(event_time) AS n, max(event_time) AS newest,
        max(max(event_time)) OVER (ORDER BY batch_no) AS high_water,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays,
        count(*) FILTER (delay > 600000000) AS over_ten_minutes
    FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS delay FROM history)
    GROUP BY batch_no)
SELECT batch_no, cnt, cnt - n AS timeless, newest, high_water,
    (newest < high_water) IS TRUE AS stale,
    delays[(n + 1) // 2] AS median_delay_us, delays[(99 * n + 99) // 100] AS p99_delay_us,
    over_ten_minutes
FROM batches
