SELECT window_start, window_end, action_type, count(*) AS cnt, max(batch_no) AS last_batch_no
FROM windowed JOIN marks USING (batch_no)
WHERE mark IS NULL OR window_end > mark
GROUP BY ALL
