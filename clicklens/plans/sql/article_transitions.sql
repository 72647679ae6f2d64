WITH enriched AS (
  SELECT article_id, session_id, age_seconds, referrer, clicked_at,
         CAST(year(click_date) AS INTEGER) AS year,
         CAST(month(click_date) AS INTEGER) AS month,
         CAST(day(click_date) AS INTEGER) AS day,
         CASE WHEN click_hour IS NULL THEN NULL
              WHEN click_hour = 0 THEN 'Night'
              WHEN click_hour < 12 THEN 'Morning'
              WHEN click_hour < 16 THEN 'AfterNoon'
              WHEN click_hour < 20 THEN 'Evening'
              ELSE 'Night' END AS daypart,
         CAST(channel = 'direct' AS INTEGER) AS is_direct,
         CAST(channel = 'internal' AS INTEGER) AS is_internal,
         CAST(channel = 'facebook' AS INTEGER) AS is_facebook,
         CAST(channel = 'external' AS INTEGER) AS is_external,
         channel
  FROM (
    SELECT c.article_id, c.session_id, c.age_seconds, c.referrer,
           a.published_at + c.age_seconds AS clicked_at,
           DATE '1970-01-01' + CAST(floor((a.published_at + c.age_seconds) / 86400.0) AS INTEGER) AS click_date,
           CAST(floor(((a.published_at + c.age_seconds)
                       - floor((a.published_at + c.age_seconds) / 86400.0) * 86400) / 3600.0) AS INTEGER) AS click_hour,
           CASE WHEN contains(c.referrer, 'www.nordavis.example') THEN 'internal'
              WHEN c.referrer = '.' THEN 'direct'
              WHEN contains(c.referrer, 'facebook') THEN 'facebook'
              ELSE 'external' END AS channel
    FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  ) t
), ordered AS (
  SELECT article_id,
         lag(article_id) OVER (PARTITION BY session_id ORDER BY clicked_at, article_id) AS prev
  FROM enriched WHERE session_id IS NOT NULL AND clicked_at IS NOT NULL
)
SELECT prev AS from_article_id, article_id AS to_article_id, count(*) AS transitions
FROM ordered WHERE prev IS NOT NULL GROUP BY 1, 2
