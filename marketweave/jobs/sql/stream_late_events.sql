SELECT * EXCLUDE (arrived_at) FROM history JOIN marks USING (batch_no) WHERE event_time < mark
