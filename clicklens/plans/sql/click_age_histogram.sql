SELECT CAST(floor(age_seconds / 3600.0) AS BIGINT) AS age_hour, count(*) AS clicks
FROM click_log WHERE age_seconds IS NOT NULL GROUP BY 1
