SELECT DISTINCT id, type, label FROM vertex_mentions
