WITH parts(daypart, lo, hi) AS (
  VALUES ('Morning', 1705276800, 1705320000), ('AfterNoon', 1705320000, 1705334400),
         ('Evening', 1705334400, 1705348800), ('Night', 1705348800, 1705363200)
)
SELECT p.daypart, CAST(coalesce(sum(a.total_views), 0) AS BIGINT) AS views
FROM parts p LEFT JOIN article_reads a ON a.published_at >= p.lo AND a.published_at < p.hi
GROUP BY p.daypart
