SELECT c.article_id, c.session_id, c.age_seconds, c.referrer,
       a.published_at + c.age_seconds AS clicked_at
FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
