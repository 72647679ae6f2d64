WITH counters AS (
  SELECT article_id, CAST(max(total_views) AS BIGINT) AS counter_views FROM article_reads GROUP BY article_id
), logged AS (
  SELECT article_id, count(*) AS logged_clicks FROM click_log GROUP BY article_id
)
SELECT c.article_id, c.counter_views, coalesce(l.logged_clicks, 0) AS logged_clicks,
       c.counter_views - coalesce(l.logged_clicks, 0) AS difference
FROM counters c LEFT JOIN logged l ON c.article_id = l.article_id
