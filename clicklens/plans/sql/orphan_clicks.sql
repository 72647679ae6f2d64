SELECT c.article_id, c.session_id, c.age_seconds, c.referrer
FROM click_log c
WHERE NOT EXISTS (SELECT 1 FROM article_reads a WHERE a.article_id = c.article_id)
