SELECT a.article_id, a.url, a.avg_views, a.total_views, a.direct_views, a.internal_views,
       a.facebook_views, a.external_views, a.section, a.published_at,
       c.session_id, c.age_seconds, c.referrer
FROM article_reads a JOIN click_log c ON a.article_id = c.article_id
