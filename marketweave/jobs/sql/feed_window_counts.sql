SELECT * FROM feed_counts
