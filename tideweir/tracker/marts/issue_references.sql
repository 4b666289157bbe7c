SELECT source_id, target_id, count(*) AS n_comments, min(created_at) AS first_seen_at FROM mention_links GROUP BY ALL
