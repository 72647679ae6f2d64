SELECT DATE '1970-01-01' + CAST(floor(published_at / 86400.0) AS INTEGER) AS publish_date,
       section, count(DISTINCT article_id) AS articles, CAST(sum(total_views) AS BIGINT) AS total_views
FROM article_reads WHERE published_at IS NOT NULL GROUP BY 1, 2
