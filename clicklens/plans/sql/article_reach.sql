SELECT article_id, count(*) AS clicks, count(DISTINCT session_id) AS sessions
FROM click_log GROUP BY article_id
