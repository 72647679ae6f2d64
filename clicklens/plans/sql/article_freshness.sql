SELECT article_id, count(*) AS clicks,
       count(*) FILTER (WHERE age_seconds >= 0 AND age_seconds < 86400) AS first_day_clicks,
       (count(*) FILTER (WHERE age_seconds >= 0 AND age_seconds < 86400)) / count(*) AS first_day_share
FROM click_log GROUP BY article_id
