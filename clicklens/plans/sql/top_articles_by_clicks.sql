SELECT article_id, clicks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT article_id, count(*) AS clicks,
         row_number() OVER (ORDER BY count(*) DESC, article_id) AS rank
  FROM click_log GROUP BY article_id
) t WHERE rank <= 100
