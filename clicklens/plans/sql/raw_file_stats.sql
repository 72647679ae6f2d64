SELECT file_name, count(*) AS lines,
       CAST(sum(CASE WHEN contains(line, 'nordavis/404') THEN 1 ELSE 0 END) AS BIGINT) AS not_live_lines
FROM (SELECT file_name, line FROM article_lines UNION ALL SELECT file_name, line FROM click_lines) x
GROUP BY file_name
