SELECT * EXCLUDE (arrived_at) FROM history
