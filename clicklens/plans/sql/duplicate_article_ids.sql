SELECT article_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT article_id, url, avg_views, total_views, direct_views, internal_views, facebook_views,
             external_views, section, published_at, count(*) AS n
      FROM article_reads
      GROUP BY ALL) v
GROUP BY article_id
HAVING sum(n) >= 2
