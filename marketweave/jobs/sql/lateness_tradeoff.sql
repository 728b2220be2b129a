WITH timed AS (
    SELECT mark + INTERVAL 10 MINUTE - event_time AS behind
    FROM history JOIN marks USING (batch_no) WHERE event_time IS NOT NULL)
SELECT *, late / nullif((SELECT count(*) FROM timed), 0) AS late_share
FROM (
    SELECT limit_minutes,
        (SELECT count(*) FROM timed WHERE behind > to_minutes(limit_minutes)) AS late
    FROM (SELECT unnest([0, 1, 5, 10, 30, 60, 360]) AS limit_minutes))
