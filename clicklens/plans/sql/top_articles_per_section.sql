WITH pairs AS (
  SELECT a.section, a.article_id, count(*) AS clicks
  FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  GROUP BY a.section, a.article_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY clicks DESC, article_id) AS rank FROM pairs
)
SELECT section, article_id, clicks, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
