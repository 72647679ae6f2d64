SELECT article_id, CAST(sum(total_views) AS BIGINT) AS total_views
FROM article_reads WHERE published_at >= 1705276800 AND published_at < 1705708800
GROUP BY article_id
