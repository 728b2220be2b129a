-- Each batch's lateness mark, from the batches before it.
SELECT batch_no,
    max(max(event_time)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 10 MINUTE AS mark
FROM history GROUP BY batch_no
