SELECT article_id, session_id, age_seconds, referrer, count(*) AS copies
FROM click_log
GROUP BY ALL
HAVING count(*) >= 2
