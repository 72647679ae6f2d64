WITH flags AS (
  SELECT c.*, NOT EXISTS (SELECT 1 FROM article_reads a WHERE a.article_id = c.article_id) AS orphan
  FROM click_log c
), totals AS (
  SELECT CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_article,
         CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS null_session,
         CAST(count(*) FILTER (WHERE age_seconds IS NULL) AS BIGINT) AS null_age,
         CAST(count(*) FILTER (WHERE referrer IS NULL) AS BIGINT) AS null_referrer,
         CAST(count(*) FILTER (WHERE age_seconds < 0) AS BIGINT) AS negative_age
  FROM flags
), repeats AS (
  SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated_row
  FROM (SELECT count(*) AS n FROM click_log GROUP BY article_id, session_id, age_seconds, referrer) g
)
SELECT 'orphan_article' AS rule, orphan_article AS rows FROM totals
UNION ALL SELECT 'null_session', null_session FROM totals
UNION ALL SELECT 'null_age', null_age FROM totals
UNION ALL SELECT 'null_referrer', null_referrer FROM totals
UNION ALL SELECT 'negative_age', negative_age FROM totals
UNION ALL SELECT 'repeated_row', repeated_row FROM repeats
